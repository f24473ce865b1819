"""Data quality checks, gates and monitoring jobs."""
