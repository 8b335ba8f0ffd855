"""Spark jobs that turn captured forum responses into clean post tables, exports and reports."""
