"""Machine learning models trained on player and team stats."""
