"""Queries that only read. Each takes a session and a warehouse or a folder of input tables."""
