"""Column expressions for listing data, using only built-in Spark functions."""
