"""Readers for the input tables, and writers for output tables and CSV files."""
