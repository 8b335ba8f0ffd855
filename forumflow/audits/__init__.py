"""Crawl audit reports covering fetch activity, data loss and changes."""
