"""Explainability for the live model."""
