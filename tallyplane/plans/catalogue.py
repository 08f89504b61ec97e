"""Rankings and tag analytics over the artist catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tallyplane.jobs import catalogue
from tallyplane.jobs.catalogue import (
    DEFAULT_TOP_K,
    COUNTRY_COL,
    DEFAULT_COUNTRY,
    LISTENERS_COL,
    PLAYS_COL,
    TAGS_COL,
)
from tallyplane.operators import ranking, tags
from tallyplane.operators.least_squares import fit_line_per_group
from tallyplane.operators.moments import compute_moments
from tallyplane.operators.set_similarity import find_most_similar_sets
from tallyplane.sources.artists import parse_artists
from tallyplane.sources.lines import drop_headers
from tallyplane.sources.outputs import write_result, write_text
from tallyplane.sources.tables import load_table, save_table
from tallyplane.sources.versioned import VersionedTable
from tallyplane.workspace import create_temp_database, new_temp_path

NUM_DISTINCTIVE_TAGS = 5
MIN_ROWS_PER_FIT = 10
MIN_TAG_SIMILARITY = 0.85


def _load_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "artists")


def _load_artist_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    artists = _load_artists(spark, data_dir).select(
        "mbid", "artist_lastfm", PLAYS_COL, TAGS_COL
    )
    return tags.explode_tags(artists, TAGS_COL)


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw export into typed rows, keeping each row's source line id."""
    lines = load_table(spark, data_dir, "artist_lines")
    return parse_artists(drop_headers(lines)).drop("file_name", "line_no", "line")


def updated_catalogue(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Upsert the newer export by id into a versioned copy of the catalogue and return it."""
    output_dir = path or new_temp_path(spark, "catalogue")
    table = VersionedTable(spark, f"{output_dir}/artists")
    if table.version() < 0:
        table.commit(_load_artists(spark, data_dir))
    lines = load_table(spark, data_dir, "artist_lines")
    return catalogue.upsert_export(table, lines, f"{output_dir}/rejected")


def artists_with_row_ids(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Assign each row a unique ``row_id`` and save the table so later jobs see the same ids."""
    artists = _load_artists(spark, data_dir).select("mbid", "artist_mb", PLAYS_COL)
    artists_with_ids = ranking.with_row_ids(artists, "row_id")
    return save_table(
        artists_with_ids, f"{database or create_temp_database(spark)}.artist_ids"
    )


def play_chart(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Rank all artists by descending plays and write files whose names sort in rank order."""
    artists = _load_artists(spark, data_dir).select("mbid", "artist_lastfm", PLAYS_COL)
    order = ranking.build_descending_order(PLAYS_COL, "artist_lastfm", "mbid")
    ranked = ranking.sort_with_row_numbers(artists, order, "chart_no")
    write_result(ranked, path or new_temp_path(spark, "chart"))
    return ranked


def most_played_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist with the most plays."""
    return catalogue.most_played(_load_artists(spark, data_dir))


def most_heard_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by listeners, with their rank."""
    artists = _load_artists(spark, data_dir).select("artist_lastfm", LISTENERS_COL)
    order = ranking.build_descending_order(LISTENERS_COL, "artist_lastfm")
    return ranking.top_k_rows(artists, order, DEFAULT_TOP_K, "chart_no")


def tagged_home_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artists from the United Kingdom whose tag list is not empty."""
    condition = (col(COUNTRY_COL) == DEFAULT_COUNTRY) & (col(TAGS_COL) != "")
    return (
        _load_artists(spark, data_dir)
        .filter(condition)
        .select("mbid", "artist_lastfm", TAGS_COL)
    )


def listeners_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total listeners per country, without normalizing country names."""
    return (
        _load_artists(spark, data_dir)
        .groupBy(COUNTRY_COL)
        .agg(F.sum(LISTENERS_COL).alias("total_listeners"))
    )


def top_countries_by_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by total listeners."""
    return catalogue.top_countries(_load_artists(spark, data_dir))


def top_countries_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by total plays."""
    artists = _load_artists(spark, data_dir)
    return ranking.top_groups_by_sum(
        artists, COUNTRY_COL, PLAYS_COL, "total_plays", DEFAULT_TOP_K
    )


def plays_on_listeners_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress plays on listeners per country with 10+ artists; the slope is plays per listener."""
    artists = _load_artists(spark, data_dir)
    return fit_line_per_group(
        artists, [COUNTRY_COL], LISTENERS_COL, PLAYS_COL, MIN_ROWS_PER_FIT
    )


def artist_tags(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Save and return a table with one row per artist and tag occurrence."""
    occurrences = _load_artist_tags(spark, data_dir)
    return save_table(
        occurrences, f"{database or create_temp_database(spark)}.artist_tags"
    )


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each tag."""
    return tags.count_tags(_load_artist_tags(spark, data_dir))


def tag_count_lines(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Write the tag counts as tab-separated text for other tools and read the lines back."""
    output_dir = path or new_temp_path(spark, "tag-counts")
    write_text(
        tag_counts(spark, data_dir).select("count_tag", "tag"), "%d\t%s", output_dir
    )
    return spark.read.text(output_dir, lineSep="\n").toDF("line")


def country_tag_counts(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Save and return a table of tag counts per country."""
    counts = tags.count_tags(
        tags.explode_tags(_load_artists(spark, data_dir), TAGS_COL), COUNTRY_COL
    )
    return save_table(
        counts, f"{database or create_temp_database(spark)}.country_tag_counts"
    )


def tag_play_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum play count per tag, or null if all of its play counts are null."""
    return (
        _load_artist_tags(spark, data_dir)
        .groupBy("tag")
        .agg(F.max(PLAYS_COL).alias(PLAYS_COL))
    )


def tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count, total listeners and maximum play count per tag."""
    return (
        tags.explode_tags(_load_artists(spark, data_dir), TAGS_COL)
        .groupBy("tag")
        .agg(
            count("*").alias("count_tag"),
            F.sum(LISTENERS_COL).alias("total_listeners"),
            F.max(PLAYS_COL).alias("max_scrobbles"),
        )
    )


def tag_play_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and population variance of plays per tag."""
    return compute_moments(_load_artist_tags(spark, data_dir), PLAYS_COL, ["tag"])


def top_tags_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags, grouped by untrimmed value and trimmed for output."""
    return catalogue.top_tags_as_written(_load_artists(spark, data_dir))


def top_tags_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags after trimming surrounding spaces."""
    return tags.top_tags(_load_artists(spark, data_dir), TAGS_COL, DEFAULT_TOP_K)


def top_home_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest tag, as written, among the artists from the United Kingdom."""
    return catalogue.top_tag_in_country(_load_artists(spark, data_dir))


def top_tag_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tag per country."""
    return tags.top_tag_per_group(_load_artists(spark, data_dir), TAGS_COL, COUNTRY_COL)


def distinctive_country_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tags by TF-IDF per non-empty country, treating countries as documents."""
    artists_with_country = _load_artists(spark, data_dir).filter(col(COUNTRY_COL) != "")
    return tags.top_tags_by_tfidf(
        artists_with_country, TAGS_COL, COUNTRY_COL, NUM_DISTINCTIVE_TAGS
    )


def top_tag_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of the ten most frequent tags, with its artist."""
    top_tags = top_tags_trimmed(spark, data_dir).select("tag")
    return _load_artist_tags(spark, data_dir).join(broadcast(top_tags), "tag")


def top_tag_leaders(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return the most played artists for each of the top ten tags, saving each step as a table."""
    top_artists = catalogue.tag_leaders(
        _load_artists(spark, data_dir), database or create_temp_database(spark)
    )
    return ranking.sort_with_salt(
        top_artists, ranking.build_descending_order(PLAYS_COL, "tag", "artist_lastfm")
    )


def all_tag_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played artists per tag, including ties."""
    top_artists = ranking.filter_to_group_max(
        _load_artist_tags(spark, data_dir), ["tag"], PLAYS_COL
    )
    return top_artists.select("tag", "mbid", "artist_lastfm", PLAYS_COL)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's nearest neighbour by tag set, if the similarity is at least 0.85."""
    tags_with_mbid = _load_artist_tags(spark, data_dir).filter(col("mbid") != "")
    nearest = find_most_similar_sets(tags_with_mbid, "mbid", "tag", MIN_TAG_SIMILARITY)
    return nearest.withColumnRenamed("neighbor", "neighbor_mbid")
