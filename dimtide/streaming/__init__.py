"""Structured Streaming jobs that process each micro-batch in one warehouse transaction."""
