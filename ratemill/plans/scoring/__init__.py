"""Batch scoring of stored loans."""
