"""Structured Streaming jobs that process incoming event files."""
