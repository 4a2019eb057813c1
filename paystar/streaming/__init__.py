"""Structured Streaming jobs over the transaction records."""
