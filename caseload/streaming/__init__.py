"""Structured Streaming jobs over arriving case versions and status reports."""
