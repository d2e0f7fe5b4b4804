"""Error metrics for the interest rate models."""
