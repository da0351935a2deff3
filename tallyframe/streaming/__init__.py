"""Structured Streaming versions of the incremental feature blocks."""
