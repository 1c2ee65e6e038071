"""Structured Streaming jobs that keep stored tables current while records, predictions and logs arrive."""
