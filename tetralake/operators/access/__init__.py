"""Group membership, row-level security filters and access audits."""
