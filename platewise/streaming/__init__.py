"""Structured Streaming jobs over the change feed and user sign-ups."""
