"""Structured Streaming jobs: captures and prices arrive as files and are merged into stored tables."""
