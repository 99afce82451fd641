"""Read-only data quality checks for exports and stored rows."""
