"""Incremental order jobs on Structured Streaming."""
