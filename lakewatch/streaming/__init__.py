"""Structured Streaming: the three-zone ingest, stream-kept small tables and stateful operators."""
