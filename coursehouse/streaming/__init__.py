"""Structured Streaming queries for silver ingestion and incremental summaries."""
