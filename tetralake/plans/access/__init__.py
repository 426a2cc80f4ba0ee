"""Jobs and audits for the row-filtered sales table."""
