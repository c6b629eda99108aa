"""Structured Streaming jobs: landing broker messages and maintaining rollups."""
