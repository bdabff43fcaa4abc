"""Structured Streaming jobs over the observation and packed-encounter feeds."""
