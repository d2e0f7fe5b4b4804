"""Scoring and validation of logged requests."""
