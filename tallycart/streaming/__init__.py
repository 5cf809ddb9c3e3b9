"""Structured Streaming jobs that incrementally update report tables."""
