"""Column expressions for money, names, dates and delimited text, using only built-in Spark functions."""
