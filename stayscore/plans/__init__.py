"""Batch jobs. Each combines operators, writes to a given location, and is safe to rerun."""
