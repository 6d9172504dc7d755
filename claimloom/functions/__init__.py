"""Column expressions shared across jobs, implemented using only built-in Spark functions."""
