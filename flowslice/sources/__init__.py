"""Readers and writers for input tables, CSV feeds, stored tables and CSV exports."""
