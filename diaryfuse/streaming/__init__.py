"""Structured Streaming jobs over stage extracts that arrive as files."""
