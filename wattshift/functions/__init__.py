"""Column expressions and aggregate helpers built from Spark built-ins."""
