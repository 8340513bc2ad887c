"""Structured Streaming jobs that incrementally update tables as fetches and revisions arrive."""
