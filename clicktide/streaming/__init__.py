"""Structured Streaming jobs over arriving event documents."""
