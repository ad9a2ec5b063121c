"""Structured Streaming jobs: incremental cleaning, running aggregates, latest revisions."""
