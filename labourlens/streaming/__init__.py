"""Structured Streaming jobs over delivered survey records."""
