"""Reusable DataFrame transformations. Extracts are kept separate by `extract_date`."""
