"""Ingestion of delivered CSV files."""
