"""Persistent tables updated incrementally by both batch and streaming jobs."""
