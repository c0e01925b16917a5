"""Readers and writers for the tables and CSV files shared between jobs."""
