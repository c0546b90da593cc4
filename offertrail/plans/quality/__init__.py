"""Data quality checks on the input logs: invalid values, duplicates, skew and join fan-out."""
