"""Structured Streaming jobs over the change feed and incoming CSV lines."""
