"""Spark pipelines that turn weekly player and team API responses into validated marts, history and analytics."""
