"""Structured Streaming jobs over the API response log."""
