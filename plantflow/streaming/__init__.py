"""Structured Streaming jobs: ingestion, stream-to-table loads, dedup and state."""
