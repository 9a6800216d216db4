"""Warehouse jobs: staging, dimensions, facts, reports, checks and analyses."""
