"""Structured Streaming jobs over the payment log and the scoring requests."""
