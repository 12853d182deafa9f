"""Column expressions for row-level rules, implemented with Spark built-in functions."""
