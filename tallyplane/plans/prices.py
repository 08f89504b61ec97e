"""Rental listing price queries over raw CSV lines and archived summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from tallyplane.jobs.prices import DISTRICT_KEY, extract_prices
from tallyplane.operators.moments import (
    MOMENT_COLUMNS,
    merge_moments,
    compute_moments,
    find_outliers,
    rollup_moments,
)
from tallyplane.operators.ranking import head_and_tail
from tallyplane.sources.listings import (
    extract_listing_fields,
    parse_listings,
    parse_priced_listings,
)
from tallyplane.sources.tables import load_table, save_table
from tallyplane.workspace import create_temp_database, new_temp_path

PREVIEW_LINES = 3
OUTLIER_Z_THRESHOLD = 3.0
ROLLUP_LEVELS = ["all", "district", "room"]


def _load_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "listing_lines")


def raw_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw district, room type and price fields, indexed from the end of each line."""
    fields = extract_listing_fields(
        _load_listing_lines(spark, data_dir), "district", "room_type", "price"
    )
    return fields.select("line_id", "district", "room_type", "price")


def valid_prices(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Return the valid prices and write the remaining lines out as rejected records."""
    lines = _load_listing_lines(spark, data_dir)
    prices = extract_prices(lines, path or new_temp_path(spark, "rejected-listings"))
    return prices.select("line_id", "file_name", "price")


def file_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's first and last three lines, to spot bad headers and truncated exports."""
    lines = _load_listing_lines(spark, data_dir)
    return head_and_tail(lines, ["file_name"], "line_id", PREVIEW_LINES)


def mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of all valid prices."""
    listings = parse_priced_listings(_load_listing_lines(spark, data_dir))
    return compute_moments(listings, "price").select("n", "mean")


def price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and population variance of all valid prices."""
    listings = parse_priced_listings(_load_listing_lines(spark, data_dir))
    return compute_moments(listings, "price").select("n", "variance")


def file_summaries(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Save and return a mergeable price summary per file, so the raw files need not be retained."""
    listings = parse_listings(_load_listing_lines(spark, data_dir))
    summaries = compute_moments(listings, "price", ["file_name"])
    return save_table(
        summaries, f"{database or create_temp_database(spark)}.file_summaries"
    )


def pooled_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived summaries per district and add a grand total row flagged ``is_total``."""
    summaries = load_table(spark, data_dir, "price_summaries")
    per_district = merge_moments(summaries, DISTRICT_KEY).select(
        lit(False).alias("is_total"), "*"
    )
    overall = merge_moments(summaries).withColumn("is_total", lit(True))
    return per_district.unionByName(overall, allowMissingColumns=True)


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price summaries by district and room type; ``grain`` names the aggregation level."""
    listings = parse_listings(
        _load_listing_lines(spark, data_dir), "district", "room_type"
    )
    summaries = rollup_moments(listings, "price", ["district", "room_type"])
    grain = get(lit(ROLLUP_LEVELS), "depth").alias("grain")
    return summaries.select(grain, "district", "room_type", *MOMENT_COLUMNS)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced more than three standard deviations from their district's mean."""
    listings = parse_priced_listings(_load_listing_lines(spark, data_dir), "district")
    prices = listings.select("line_id", "district", "price")
    return find_outliers(prices, "price", DISTRICT_KEY, OUTLIER_Z_THRESHOLD)
