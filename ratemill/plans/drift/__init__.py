"""Data drift between the two sources."""
