"""Jobs and queries that turn PDF folders, scans and model replies into tables."""
