"""Reports on players, teams and coaches."""
