"""Structured Streaming jobs that score and monitor responses during data collection."""
