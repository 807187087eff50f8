"""Structured Streaming jobs over the catalog message topic."""
