"""Jobs and queries that build evaluation datasets, score replies and report on runs."""
