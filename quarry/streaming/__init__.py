"""Structured Streaming jobs with restartable progress."""
