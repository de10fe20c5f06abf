"""Structured Streaming jobs over the queue and the handler log."""
