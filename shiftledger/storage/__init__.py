"""Storage for intermediate results and for tables that persist between job runs."""
