"""Structured Streaming jobs over the change feed and the CSV landing folder."""
