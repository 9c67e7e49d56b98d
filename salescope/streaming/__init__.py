"""Structured Streaming versions of the sales fact and daily revenue."""
