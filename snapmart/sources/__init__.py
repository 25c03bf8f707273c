"""Data access for input tables, raw API responses and job output tables."""
