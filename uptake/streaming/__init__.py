"""Structured Streaming jobs over the comment table."""
