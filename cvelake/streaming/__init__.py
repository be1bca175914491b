"""Structured Streaming jobs: continuous change detection and the update
job run per micro-batch."""
