"""Jobs that build the staging views, the incremental table and the team marts, and run the full weekly refresh."""
