"""Read text files as a table of lines: ``line_id``, ``file_name``, ``line_no`` and ``line``.

Every parser in this package accepts this schema, so a job behaves the same on raw files and on
lines that were archived as a table.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    trim,
    when,
    xxhash64,
)

from tallyplane.functions.fields import extract_quoted_field
from tallyplane.workspace import materialize

HEADER_LINE_NO = 1
# At 24 bytes per 128 MB split, this caps the broadcast at about 50 MB (250 TB of input).
_MAX_BROADCAST_SPLITS = 2_000_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a table of lines, including blank lines.

    ``line_no`` starts at 1 in each file, and ``line_id`` runs from 1 across all files in path order.
    Large files are read in parallel splits without shuffling or persisting any lines: a first pass
    only counts the lines per split. The files must not change while the result is in use.
    """
    scan_df = _pin_file_splits(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("scan_no"),
            col("value").alias("line"),
        )
    )
    scan_df = scan_df.withColumn("split", xxhash64("file_name", "split_start"))
    offsets = materialize(_compute_split_offsets(scan_df))
    if offsets.count() <= _MAX_BROADCAST_SPLITS:
        offsets = broadcast(offsets)
    return scan_df.join(offsets, "split").select(
        (col("scan_no") + col("id_offset")).alias("line_id"),
        "file_name",
        (col("scan_no") + col("no_offset")).alias("line_no"),
        "line",
    )


def _pin_file_splits(scan_df: DataFrame) -> DataFrame:
    """Plan the scan once, so Spark does not re-split the files per action based on available cores."""
    spark = scan_df.sparkSession
    java_df = scan_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(java_df.javaRDD(), java_df.schema()), spark
    )


def _compute_split_offsets(scan_df: DataFrame) -> DataFrame:
    """Compute the per-split offsets that convert ``scan_no`` to ``line_id`` and ``line_no``."""
    splits = scan_df.groupBy("file_name", "split_start", "split").agg(
        F.max("scan_no").alias("last_scan_no"), count("*").alias("size")
    )
    # These windows process only one row per split, no more than Spark's own scan plan already holds.
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    global_window = Window.orderBy("file_name", "split_start")
    return splits.select(
        "split",
        (F.sum("size").over(global_window) - col("last_scan_no")).alias("id_offset"),
        (F.sum("size").over(file_window) - col("last_scan_no")).alias("no_offset"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``line`` except each file's header, in a single pass and without line numbers.

    Spark's CSV reader can also skip headers, but it drops blank lines as well.
    """
    # Tag lines in a file's first split with a hash of its path, and all other lines with 0.
    # A header is a line where the tag changes to a nonzero value.
    is_first_split = col("_metadata.file_block_start") == 0
    file_hash = when(is_first_split, xxhash64("_metadata.file_path")).otherwise(0)
    scan_df = spark.read.text(path).select(
        file_hash.alias("file"), col("value").alias("line")
    )
    is_header = arrow_udf(_is_first_line, "boolean").asNondeterministic()
    return scan_df.filter(~is_header("file")).select("line")


def _is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    previous_hash = 0
    for batch in batches:
        file_hashes = np.append(previous_hash, batch)
        yield pa.array((file_hashes[1:] != file_hashes[:-1]) & (file_hashes[1:] != 0))
        previous_hash = file_hashes[-1]


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file."""
    return lines.filter(col("line_no") != HEADER_LINE_NO)


def parse_quoted_csv(
    lines: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse lines into ``line_id`` and one string column per field, skipping headers and blank lines.

    Unless ``columns`` is given, column names come from the header, which all files must share.
    Empty and missing fields become null, and extra fields are dropped. Multiline records are not
    supported, so an unclosed quote corrupts only its own line.
    """
    names = _parse_header_names(lines) if columns is None else columns
    fields = [
        extract_quoted_field(col("line"), index).alias(name)
        for index, name in enumerate(names)
    ]
    return drop_headers(lines).filter(trim("line") != "").select("line_id", *fields)


def _parse_header_names(lines: DataFrame) -> list[str]:
    header = lines.filter(col("line_no") == HEADER_LINE_NO).first()
    if header is None:
        raise ValueError("The input holds no header line")
    names = next(csv.reader([header.line], escapechar="\\"))
    return [name or f"_c{index}" for index, name in enumerate(names)]


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read quoted CSV files into ``line_id`` and string columns named by the header."""
    return parse_quoted_csv(read_lines(spark, path))
