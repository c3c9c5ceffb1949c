"""Structured Streaming jobs: billing exports and lookup requests processed as they arrive."""
