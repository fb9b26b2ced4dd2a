"""Batch jobs that build and maintain the raw, clean and wide tables."""
