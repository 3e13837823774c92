"""Structured Streaming jobs: the cleaning job and live metrics on landing files."""
