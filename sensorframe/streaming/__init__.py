"""Structured Streaming jobs for in-progress drives, uploads and tuning runs."""
