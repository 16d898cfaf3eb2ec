"""Structured Streaming jobs with restart-safe, exactly-once outputs."""
