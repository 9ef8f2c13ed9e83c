"""Structured Streaming jobs over the change feed of filing records."""
