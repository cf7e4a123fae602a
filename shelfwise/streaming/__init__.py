"""Structured Streaming jobs over the daily feed."""
