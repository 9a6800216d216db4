"""Reusable DataFrame operators: deduplication, merges, keys, cursors, checks."""
