"""Structured Streaming jobs: manifests, predictions and trial logs processed as they arrive."""
