"""Structured Streaming jobs that incrementally process the data that has arrived since their last run."""
