"""Jobs that update the index and queries that serve it."""
