"""Structured Streaming jobs over landing raw arrival records."""
