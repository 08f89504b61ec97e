"""Predefined queries over a directory of the standard Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Each query module has a matching
``*_sql`` module with the equivalent DuckDB SQL, and the tests compare their results.

Queries that write output also accept a ``path`` or a ``database``. By default they create a new one
in the session's shared directory and log its location.
"""
