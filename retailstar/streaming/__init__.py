"""Structured Streaming jobs over sale lines as they arrive."""
