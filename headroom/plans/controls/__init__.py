"""Control checks that run before report sign-off."""
