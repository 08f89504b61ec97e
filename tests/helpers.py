"""Shared assertions and test utilities."""

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tallyplane.sources.tables import SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<int>": "INTEGER[]",
    "array<double>": "DOUBLE[]",
}


def read_rows(data_dir, name):
    """Read a standard table as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query on the standard tables and return its rows and (column, type) pairs."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.fetchall(), list(zip(result.columns, map(str, result.types)))


def assert_matches_sql(df, data_dir, sql):
    expected_rows, expected_schema = run_sql(data_dir, sql)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == expected_schema
    assert_same_rows(df, expected_rows)


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` has the expected rows in any order, with floats within ``tolerance``."""
    actual = sorted(df.collect(), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def all_finite(values, length):
    """Return whether ``values`` consists of exactly ``length`` finite numbers."""
    return (
        values is not None
        and len(values) == length
        and all(value is not None and math.isfinite(value) for value in values)
    )


def distance_matrix(left, right):
    """Compute pairwise Euclidean distances between the rows of two matrices by brute force."""
    return np.array([np.sqrt(np.square(right - row).sum(axis=1)) for row in left])


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_output_lines(output_dir):
    """Read the lines of all Spark part files in a local directory."""
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
