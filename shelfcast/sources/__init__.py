"""Readers and writers for input folders, stored tables, CSV, databases and the feed service."""
