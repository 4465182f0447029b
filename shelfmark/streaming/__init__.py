"""Structured Streaming jobs that incrementally update exports and stored reports."""
