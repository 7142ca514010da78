"""Column expressions shared across operators, all based on Spark built-in functions."""
