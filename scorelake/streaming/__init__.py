"""Structured Streaming jobs that incrementally update tables as responses and rows arrive."""
