"""Email generation jobs and queries."""
