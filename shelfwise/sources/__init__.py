"""Declared schemas and table readers and writers."""
