"""Structured Streaming jobs that incrementally update stored tables from story and label feeds."""
