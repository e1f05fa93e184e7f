"""Column expressions for the lending rules, using only built-in Spark functions."""
