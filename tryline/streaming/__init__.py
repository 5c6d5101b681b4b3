"""Structured Streaming versions of the two ingestion flows."""
