"""Structured Streaming jobs: decoding, live tables, history and monitors."""
