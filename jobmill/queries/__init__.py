"""Predefined queries over a data directory containing the six standard tables (see `tables`).

Each query takes `(spark, data_dir)` and returns a DataFrame. Intermediate output is written to a new workspace that
lasts for the lifetime of the Spark application; to persist results, call the job in `plans` or `streaming` with your
own paths. Most queries have an equivalent DuckDB SQL statement, which the tests use as a reference.
"""
