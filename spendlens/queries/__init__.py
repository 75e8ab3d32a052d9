"""Built-in queries with default parameters. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that can be expressed in SQL have an adjacent constant with a straightforward reference
implementation in DuckDB's dialect. The tests validate each query against its reference SQL.
"""
