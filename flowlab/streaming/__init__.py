"""Structured Streaming jobs: scoring, archiving and running aggregates over topic records."""
