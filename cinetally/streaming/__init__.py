"""Structured Streaming jobs that incrementally process ratings, scores and tags."""
