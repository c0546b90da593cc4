"""Pre-ingestion checks on landing folders."""
