"""Jobs and the table-bound query catalog."""
