"""Structured Streaming jobs over the terminal feed."""
