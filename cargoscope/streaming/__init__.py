"""Incrementally maintained order-line aggregates (Structured Streaming)."""
