"""Month-end reporting: the limit summary, the exposure report and their supporting tables."""
