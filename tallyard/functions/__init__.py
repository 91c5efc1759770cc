"""Column-level cleaning and parsing functions that use only Spark's built-in expressions."""
