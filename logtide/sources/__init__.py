"""Readers: the access table, text lines, delimited, JSON and CSV files."""
