"""Readers and writers: stored tables, landed payloads and snapshot CSV files."""
