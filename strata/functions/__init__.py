"""Column-level parsers and cleaners built from Spark's built-in expressions."""
