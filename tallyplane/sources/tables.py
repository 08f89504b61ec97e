"""Schemas and readers for the standard input tables, and helpers for writing catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyplane import files
from tallyplane.functions.fields import quote_sql_string

LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
# Column order matches the field order of an artist catalogue export.
ARTISTS_SCHEMA = (
    "mbid string, artist_mb string, artist_lastfm string, country_mb string, "
    "country_lastfm string, tags_mb string, tags_lastfm string, listeners_lastfm int, "
    "scrobbles_lastfm int, ambiguous_artist boolean"
)

SCHEMAS = {
    "listing_lines": LINES_SCHEMA,
    "artist_lines": LINES_SCHEMA,
    "review_lines": LINES_SCHEMA,
    "measurement_lines": LINES_SCHEMA,
    "artists": ARTISTS_SCHEMA,
    "price_summaries": "chunk_id bigint, district string, n bigint, mean double, variance double",
    "reviews": "review_id bigint, review string, rating string, posted_at timestamp_ltz",
    "labelled_points": "point_id bigint, x array<double>, y double, observed_at timestamp_ltz",
    "feature_vectors": "vec_id bigint, features array<double>, y double",
    "incoming_vectors": "item_id bigint, features array<double>",
    "vector_pairs": "left_id bigint, right_id bigint",
    "probe_vectors": "probe_id bigint, features array<double>",
    "hyperplanes": "plane_id bigint, plane_set string, band int, normal array<double>",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def save_table(df: DataFrame, table: str) -> DataFrame:
    """Save ``df`` as a catalog table, replacing any existing table, and read it back."""
    df.write.saveAsTable(table, format="parquet", mode="overwrite")
    return df.sparkSession.table(table)


def create_table_if_not_exists(
    spark: SparkSession, table: str, schema: str, location: str | None = None
) -> None:
    """Create a Parquet table if it is missing, at ``location`` or in its database's directory."""
    statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({schema}) USING parquet"
    if location is not None:
        files.create_directory(spark, location)
        statement += (
            f" LOCATION {quote_sql_string(files.qualify_path(spark, location))}"
        )
    spark.sql(statement, args=[table])


def overwrite_table(df: DataFrame, table: str) -> DataFrame:
    """Overwrite the data in an existing table, preserving its definition, and read it back."""
    spark = df.sparkSession
    df.select(spark.table(table).columns).write.insertInto(table, overwrite=True)
    return spark.table(table)
