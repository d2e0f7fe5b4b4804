"""String parsing and feature engineering."""
