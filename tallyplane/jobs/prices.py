"""Price statistics over raw listing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyplane import files
from tallyplane.operators.joins import lookup_join
from tallyplane.operators.moments import (
    merge_moment_tables,
    merge_moments,
    compute_moments,
)
from tallyplane.sources.listings import (
    parse_priced_listings,
    select_invalid_price_lines,
)
from tallyplane.sources.outputs import validate_paths, write_result, write_text
from tallyplane.sources.versioned import VersionedTable
from tallyplane.workspace import create_local_df

DISTRICT_KEY = ("district",)


def price_mean(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the mean price of listing files as one text line, and return ``n`` and ``mean``."""
    validate_paths(spark, input_path, output_path)
    summary = _compute_price_summary(spark, input_path)
    write_text(summary.select("mean"), "%s", output_path)
    return summary.drop("variance")


def price_variance(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the population variance of prices as one text line, and return the full summary."""
    validate_paths(spark, input_path, output_path)
    summary = _compute_price_summary(spark, input_path)
    write_text(summary.select("variance"), "%s", output_path)
    return summary


def _compute_price_summary(spark: SparkSession, input_path: str) -> DataFrame:
    """Compute the one-row summary eagerly, so writing and returning it take a single scan."""
    summary = compute_moments(
        parse_priced_listings(spark.read.text(input_path).toDF("line")), "price"
    )
    return create_local_df(spark, summary.collect(), summary.schema.toDDL())


def extract_prices(lines: DataFrame, rejects_path: str) -> DataFrame:
    """Parse lines with a valid price, and write the rest unchanged to ``rejects_path``."""
    write_result(select_invalid_price_lines(lines), rejects_path)
    return parse_priced_listings(lines)


class DistrictSummaryTable:
    """A persisted table of per-district price summaries that merges each input file exactly once.

    A ledger next to the table records the files merged into each version. A ledger entry takes
    effect only after its version is committed, so a run that fails at any point is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = VersionedTable(spark, f"{path}/summaries")
        self._ledger_path = f"{path}/merged_files"

    def create(self, archived_summaries: DataFrame) -> None:
        """Initialize the table from archived summaries merged by district, unless it exists."""
        if self._table.version() < 0:
            self._table.commit(
                merge_moments(archived_summaries, DISTRICT_KEY).filter(col("n") > 0)
            )

    def merge_files(self, lines: DataFrame) -> None:
        """Merge prices from unprocessed files, given in full as ``file_name`` and ``line`` rows."""
        version = self._table.version()
        new_files = self._not_yet_merged(lines.select("file_name").distinct(), version)
        ledger_entry = write_result(
            new_files, f"{self._ledger_path}/version={version + 1}"
        )
        new_lines = lookup_join(
            lines.select("file_name", "line"), ledger_entry, ["file_name"], "left_semi"
        )
        summaries = compute_moments(
            parse_priced_listings(new_lines, "district"), "price", DISTRICT_KEY
        )
        if version >= 0:
            summaries = merge_moment_tables(self._table.read(), summaries, DISTRICT_KEY)
        self._table.commit(summaries, version + 1)

    def read(self) -> DataFrame:
        """Return the current ``n``, ``mean`` and ``variance`` for each ``district``."""
        return self._table.read()

    def _not_yet_merged(self, input_files: DataFrame, version: int) -> DataFrame:
        if not files.exists(self._spark, self._ledger_path):
            return input_files
        ledger = self._spark.read.schema("file_name string, version int").parquet(
            self._ledger_path
        )
        merged_files = ledger.filter(col("version") <= version).drop("version")
        return input_files.join(merged_files, "file_name", "left_anti")
