"""Structured Streaming jobs over the order feed and the raw envelopes."""
