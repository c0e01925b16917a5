"""Storage utilities for small text and JSON files, scratch tables and atomic output commits."""
