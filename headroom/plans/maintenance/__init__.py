"""Jobs that keep stored tables up to date. Each is idempotent and safe to rerun after an interruption."""
