"""Readers of raw extracts and typed tables, and writers of outputs."""
