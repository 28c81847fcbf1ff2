"""Column expressions built from Spark built-in functions, with no Python UDFs."""
