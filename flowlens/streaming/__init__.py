"""Structured Streaming jobs over exported flows."""
