"""Trend analysis of limits, customers and contracts across extracts.

Each window covers the extracts of a single key, so its size depends on the number of extract dates,
not on data volume.
"""
