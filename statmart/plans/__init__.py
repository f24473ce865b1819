"""DataFrame transformations that build the base relations shared by many jobs."""
