"""Data quality checks for missing, duplicate or invalid data in API responses, topics and tables."""
