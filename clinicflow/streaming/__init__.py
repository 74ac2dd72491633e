"""Structured Streaming jobs that keep appointment state current as requests arrive."""
