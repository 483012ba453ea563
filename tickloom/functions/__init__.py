"""Column expressions for time, text, JSON and error metrics, using only built-in Spark functions."""
