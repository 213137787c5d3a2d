"""Column expressions for cleansing and validating values, using only built-in Spark functions."""
