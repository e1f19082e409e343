"""Structured Streaming feeds for the raw and bronze tables."""
