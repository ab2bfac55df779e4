"""Structured Streaming forms of ingest and sessionization."""
