"""Structured Streaming jobs that keep current tables up to date from change logs."""
