"""Bronze layer ingestion, maintenance and load auditing."""
