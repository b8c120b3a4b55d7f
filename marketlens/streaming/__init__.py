"""Structured Streaming jobs over the landed order-line feed."""
