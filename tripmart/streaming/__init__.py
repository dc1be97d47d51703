"""Structured Streaming versions of landing and reporting."""
