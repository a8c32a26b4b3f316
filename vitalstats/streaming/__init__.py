"""Structured Streaming jobs over arriving archive objects."""
