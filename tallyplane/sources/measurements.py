"""Parser for numeric CSV files: one header line, then a fixed number of decimal values per line."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split, when

from tallyplane.functions.fields import DECIMAL, matches, evaluate_once
from tallyplane.functions.vectors import is_valid_vector, unpack_vector
from tallyplane.sources.lines import read_lines, drop_headers
from tallyplane.sources.outputs import validate_paths, write_result
from tallyplane.workspace import materialize

COLUMNS = ("row_index", "x1", "x2", "y")
FEATURE_COLUMNS = COLUMNS[1:-1]
LABEL_COLUMN = COLUMNS[-1]


class NumericParseResult(NamedTuple):
    """Valid rows as ``line_id`` and double columns, and rejected lines in their original form."""

    rows: DataFrame
    rejected: DataFrame


def parse_numeric_csv(
    lines: DataFrame, columns: Sequence[str] = COLUMNS, *, parse_once: bool = False
) -> NumericParseResult:
    """Split the non-header lines into valid rows and rejected lines.

    A line is valid if it contains exactly one finite decimal number per column. Set ``parse_once``
    to materialize the parsed values when the result will be scanned several times.
    """
    is_well_formed = matches(col("line"), ",".join([DECIMAL] * len(columns)))
    values = when(is_well_formed, split("line", ",")).cast("array<double>")
    is_valid = is_valid_vector("_values", len(columns))
    parsed = drop_headers(lines).withColumn("_values", evaluate_once(values))
    # Keep the raw text and source location only for invalid lines. This flags them as rejected
    # and keeps the materialized data small.
    source_columns = [name for name in lines.columns if name != "line_id"]
    parsed = parsed.withColumns(
        {name: when(~is_valid, col(name)) for name in source_columns}
    )
    parsed = parsed.select(*lines.columns, *unpack_vector("_values", columns))
    if parse_once:
        parsed = materialize(parsed)
    return NumericParseResult(
        rows=parsed.filter(col("line").isNull()).select("line_id", *columns),
        rejected=parsed.filter(col("line").isNotNull()).select(lines.columns),
    )


def read_numeric_csv(
    spark: SparkSession, path: str, rejects_path: str, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Read numeric CSV files, writing rejected lines with their file name and line number."""
    validate_paths(spark, path, rejects_path)
    parse_result = parse_numeric_csv(read_lines(spark, path), columns, parse_once=True)
    write_result(parse_result.rejected, rejects_path)
    return parse_result.rows
