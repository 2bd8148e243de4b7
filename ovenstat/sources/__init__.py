"""Declared schemas, raw-file readers and the table store."""
