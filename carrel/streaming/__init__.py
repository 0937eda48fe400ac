"""Restartable Structured Streaming counts."""
