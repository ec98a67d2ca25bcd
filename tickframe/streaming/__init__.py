"""Structured Streaming jobs over saved feed files."""
