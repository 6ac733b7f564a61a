"""Column expression helpers that take column names and use only Spark's built-in functions."""
