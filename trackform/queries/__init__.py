"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder contains the tables listed in the README, as ``<name>.parquet``. Queries that run a full
job write its outputs to a temporary folder; call the job directly to keep them.

Most modules have a ``<module>_sql`` counterpart with a reference implementation in plain DuckDB
SQL. That SQL is deliberately naive, using global windows and range joins, and the tests compare
the two.
"""
