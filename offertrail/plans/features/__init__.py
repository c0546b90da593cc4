"""Point-in-time print features, and metrics for their predictive power and drift."""
