"""Structured Streaming versions of the order-line jobs."""
