"""Jobs that incrementally apply the order change feed to stored tables."""
