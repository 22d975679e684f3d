"""Structured Streaming jobs over reading and price lines."""
