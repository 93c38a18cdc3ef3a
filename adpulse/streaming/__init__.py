"""Structured Streaming jobs that keep summaries fresh as events arrive."""
