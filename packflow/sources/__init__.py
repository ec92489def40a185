"""Readers for tables, landed files, logs and stored production data."""
