"""Structured Streaming jobs over arriving order requests and order headers."""
