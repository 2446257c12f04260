"""Structured Streaming jobs that keep the store and its rollups current."""
