"""Structured Streaming jobs that incrementally update stored tables as log entries and PO line changes arrive."""
