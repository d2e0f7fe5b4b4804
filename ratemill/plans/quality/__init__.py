"""Data profiling and quality checks for the stored loans."""
