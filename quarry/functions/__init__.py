"""Column functions: isolation-level decoding and SQL-text analysis."""
