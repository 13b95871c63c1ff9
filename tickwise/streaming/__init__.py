"""Structured Streaming jobs and the micro-batch semantics they follow."""
