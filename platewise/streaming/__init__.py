"""Structured Streaming jobs that keep the serving tables and window stats current."""
