"""Structured Streaming jobs that incrementally update tables as sales and corrections arrive."""
