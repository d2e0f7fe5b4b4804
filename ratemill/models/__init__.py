"""Rate model serialization, scoring, explanation and training on Spark."""
