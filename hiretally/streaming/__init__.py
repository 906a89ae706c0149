"""Structured Streaming jobs. Each returns an unstarted writer that commits every micro-batch exactly once."""
