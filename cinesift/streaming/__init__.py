"""Structured Streaming jobs over the application log."""
