"""Ingestion jobs: decoding responses, fetching rosters, landing CSV files and loading the raw tables."""
