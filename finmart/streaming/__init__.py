"""Structured Streaming jobs over landed raw transaction files."""
