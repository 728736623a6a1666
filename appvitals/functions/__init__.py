"""Column expressions built entirely from Spark built-in functions."""
