"""Batch jobs that read files or tables and write tables. All are safe to run from a scheduler."""
