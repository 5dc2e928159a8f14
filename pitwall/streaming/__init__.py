"""Structured Streaming jobs over landed result files."""
