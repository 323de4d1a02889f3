"""Per-extract monitoring of limit breaches and limits that need review."""
