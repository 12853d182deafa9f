"""Structured Streaming jobs that update tables incrementally. Late data is never dropped."""
