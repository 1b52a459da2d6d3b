"""Structured Streaming jobs over stage tables."""
