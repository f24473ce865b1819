"""Readers and writers for input tables, JSON responses, CSV files, warehouse tables and scratch space."""
