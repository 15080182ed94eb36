"""Readers and writers for tables, the store, raw JSON, text logs and CSV lookups."""
