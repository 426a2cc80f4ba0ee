"""Sources and sinks: input tables, stored tables, file directories and scratch space."""
