"""Structured Streaming ingest of arriving snapshot files."""
