"""Column functions: per-row parsing and derivations, all built-in Spark expressions."""
