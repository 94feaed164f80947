"""Column-level profiling statistics for tables of any schema."""
