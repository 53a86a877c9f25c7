"""Structured Streaming jobs: incremental landing and a live mart."""
