"""End-to-end jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
