"""Structured Streaming jobs that produce exact results despite late data and restarts."""
