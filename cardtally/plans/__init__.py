"""Runnable jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write tables also take a ``warehouse``, which defaults to a new scratch warehouse.
For jobs with a deterministic result, the sibling ``*_sql`` module defines a reference query in plain
DuckDB SQL, which the tests compare the job's output against.
"""
