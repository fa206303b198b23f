"""Structured Streaming jobs: object arrivals and the live daily counts."""
