"""Models trained on the logs, each using only data from before the days it predicts."""
