"""Structured Streaming jobs: validate, count and historize audit rows as they arrive."""
