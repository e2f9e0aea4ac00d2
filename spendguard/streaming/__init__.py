"""Structured Streaming jobs over the expense feed: ingest, spend per user and category, alerts."""
