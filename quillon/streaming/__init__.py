"""Structured Streaming jobs and the stream transforms they share with batch reports."""
