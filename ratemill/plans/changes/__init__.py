"""Change data capture (CDC) processing for loans."""
