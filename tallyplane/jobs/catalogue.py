"""Artist catalogue jobs: load exports into a table and compute the five standard rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit, substring_index, trim
from pyspark.sql.types import StructType

from tallyplane.operators import tags
from tallyplane.operators.ranking import (
    max_per_group,
    build_descending_order,
    top_groups_by_sum,
    top_k_per_group,
    top_k_rows,
)
from tallyplane.sources.artists import is_valid_record, parse_artists
from tallyplane.sources.lines import read_records, drop_headers
from tallyplane.sources.outputs import write_result
from tallyplane.sources.tables import (
    ARTISTS_SCHEMA,
    create_table_if_not_exists,
    overwrite_table,
    save_table,
)
from tallyplane.sources.versioned import VersionedTable
from tallyplane.workspace import materialize

COUNTRY_COL = "country_lastfm"
TAGS_COL = "tags_lastfm"
LISTENERS_COL = "listeners_lastfm"
PLAYS_COL = "scrobbles_lastfm"

DEFAULT_TOP_K = 10
DEFAULT_COUNTRY = "United Kingdom"


def load_export(spark: SparkSession, input_path: str, table_name: str) -> DataFrame:
    """Overwrite the typed artist table with an export, creating the table if needed."""
    create_table_if_not_exists(spark, table_name, ARTISTS_SCHEMA)
    return overwrite_table(parse_artists(read_records(spark, input_path)), table_name)


def upsert_export(
    table: VersionedTable, lines_df: DataFrame, rejects_path: str
) -> DataFrame:
    """Upsert an export's lines into the table by ``mbid`` and return the updated table.

    The last line for each id replaces all existing rows with that id. Lines with a missing id or
    misaligned fields could corrupt valid rows, so they are written to ``rejects_path`` instead.
    Only changed rows are written.
    """
    records_df = drop_headers(lines_df)
    is_valid = is_valid_record(col("line"))
    write_result(records_df.filter(~is_valid), rejects_path)
    valid_df = records_df.filter(is_valid).withColumn(
        "mbid", substring_index("line", ",", 1)
    )
    latest_df = top_k_per_group(valid_df, ["mbid"], [desc("line_id")], 1)
    table.merge(
        parse_artists(latest_df).select(StructType.fromDDL(ARTISTS_SCHEMA).names),
        ["mbid"],
    )
    return table.read()


def most_played(artists_df: DataFrame, name_col: str = "artist_mb") -> DataFrame:
    """Return the name and play count of the most played artist."""
    return top_k_rows(
        artists_df.select(name_col, PLAYS_COL),
        build_descending_order(PLAYS_COL, name_col),
        1,
    )


def top_tags_as_written(artists_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the most frequent tags, counted untrimmed and then trimmed for output."""
    return tags.top_tags(artists_df, TAGS_COL, k, trim_first=False)


def top_tag_in_country(
    artists_df: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the most frequent tag, counted untrimmed, among artists from exactly ``country``."""
    return top_tags_as_written(artists_df.filter(col(COUNTRY_COL) == country), 1)


def top_countries(artists_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top countries by total listeners, without normalizing country names."""
    return top_groups_by_sum(
        artists_df, COUNTRY_COL, LISTENERS_COL, "total_listeners", k
    )


def tag_leaders(
    artists_df: DataFrame, database: str | None = None, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the most played artists for each of the top ``k`` tags, including ties, unordered.

    If ``database`` is given, the four intermediate results are saved there as tables for analysts:
    ``top_tags``, ``artist_tags``, ``top_tag_artists`` and ``top_tag_plays``.
    """
    top_tags_df = top_tags_as_written(artists_df, k)
    stored_df = (
        materialize(top_tags_df)
        if database is None
        else save_table(top_tags_df, f"{database}.top_tags")
    )
    return _get_top_artists_per_tag(artists_df, stored_df, database)


def _get_top_artists_per_tag(
    artists_df: DataFrame, top_tags_df: DataFrame, database: str | None = None
) -> DataFrame:
    def maybe_save(table_name: str, df: DataFrame) -> DataFrame:
        return df if database is None else save_table(df, f"{database}.{table_name}")

    # A tag of only spaces can rank among the top tags as an empty string, so keep it here too.
    exploded_df = tags.explode_pieces(
        artists_df.select("artist_lastfm", PLAYS_COL, TAGS_COL), TAGS_COL
    )
    artist_tags_df = maybe_save(
        "artist_tags", exploded_df.withColumn("tag", trim("tag"))
    )
    # Both broadcast DataFrames have at most k rows.
    candidates_df = maybe_save(
        "top_tag_artists",
        artist_tags_df.join(broadcast(top_tags_df.select("tag")), "tag"),
    )
    max_plays_df = maybe_save(
        "top_tag_plays", max_per_group(candidates_df, ["tag"], PLAYS_COL)
    )
    top_artists_df = candidates_df.join(broadcast(max_plays_df), ["tag", PLAYS_COL])
    return top_artists_df.select("artist_lastfm", PLAYS_COL, "tag")


def rankings(artists_df: DataFrame) -> DataFrame:
    """Union the five rankings into rows of ``section``, ``item``, ``artist`` and ``amount``."""

    def build_columns(
        section: str, item_col: str | None, artist_col: str | None, amount_col: str
    ) -> list[Column]:
        null_string = lit(None).cast("string")
        return [
            lit(section).alias("section"),
            (col(item_col) if item_col else null_string).alias("item"),
            (col(artist_col) if artist_col else null_string).alias("artist"),
            col(amount_col).cast("bigint").alias("amount"),
        ]

    top_tags_df = materialize(top_tags_as_written(artists_df))
    section_dfs = [
        most_played(artists_df).select(
            build_columns("most_played", None, "artist_mb", PLAYS_COL)
        ),
        top_tags_df.select(build_columns("top_tags", "tag", None, "count_tag")),
        _get_top_artists_per_tag(artists_df, top_tags_df).select(
            build_columns("leaders", "tag", "artist_lastfm", PLAYS_COL)
        ),
        top_tag_in_country(artists_df).select(
            build_columns("segment_tag", "tag", None, "count_tag")
        ),
        top_countries(artists_df).select(
            build_columns("countries", COUNTRY_COL, None, "total_listeners")
        ),
    ]
    return reduce(DataFrame.unionByName, section_dfs)


def export_report(spark: SparkSession, input_path: str, table_name: str) -> DataFrame:
    """Overwrite ``table_name`` with an export and compute the five rankings from it."""
    return rankings(load_export(spark, input_path, table_name))
