"""Structured Streaming versions of the ingest and window operators, and their sinks."""
