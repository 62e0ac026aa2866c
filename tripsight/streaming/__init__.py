"""Structured Streaming jobs over arriving booking export files."""
