"""Structured Streaming jobs over arriving manifest rows and CSV lines."""
