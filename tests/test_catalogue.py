"""Tests for the tag operators and catalogue jobs. All artist data is synthetic."""

from collections import Counter
from operator import itemgetter

import pytest

from tallyplane.jobs import catalogue
from tallyplane.operators.tags import top_tags
from tallyplane.plans import catalogue as plans
from tallyplane.sources.lines import read_lines
from tallyplane.sources.tables import ARTISTS_SCHEMA
from tallyplane.sources.versioned import VersionedTable
from tallyplane.workspace import create_temp_database, create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, read_rows


def make_artist_row(
    mbid, name="Name", country="Nowhere", tags="", listeners=1, plays=1
):
    return mbid, name, name, country, country, "", tags, listeners, plays, False


def write_artists_csv(path, *rows):
    lines = [row if isinstance(row, str) else ",".join(map(str, row)) for row in rows]
    path.write_text("\n".join(["header", *lines]) + "\n")
    return str(path)


@pytest.mark.parametrize(
    ("trim_first", "expected"),
    [
        (True, [("rock", 3), ("jazz", 2), ("pop", 2)]),
        (
            False,
            [("rock", 2), ("jazz", 2), ("", 1), ("pop", 1), ("pop", 1), ("rock", 1)],
        ),
    ],
)
def test_top_tags_trims_before_or_after_counting(spark, trim_first, expected):
    rows = zip(["rock; pop", "pop; rock", "jazz; rock", "", "jazz; ", None])
    df = create_local_df(spark, rows, "tags string")
    assert top_tags(df, "tags", 10, trim_first=trim_first).collect() == expected


def test_tag_leaders_repeats_rows_for_duplicate_top_tags(spark):
    rows = [
        make_artist_row("1", "A", tags="rock; ", plays=9),
        make_artist_row("2", "B", tags=" rock", plays=3),
    ]
    database = create_temp_database(spark)
    leaders_df = catalogue.tag_leaders(
        create_local_df(spark, rows, ARTISTS_SCHEMA), database
    )
    assert_same_rows(leaders_df, [("A", 9, "rock"), ("A", 9, "rock"), ("A", 9, "")])
    table_names = {
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    }
    assert table_names == {
        "top_tags",
        "artist_tags",
        "top_tag_artists",
        "top_tag_plays",
    }


def test_report_overwrites_previous_loads_and_is_idempotent(spark, tmp_path):
    table_name = f"{create_temp_database(spark)}.artists"
    catalogue.load_export(
        spark,
        write_artists_csv(tmp_path / "old.csv", make_artist_row("0", plays=99)),
        table_name,
    )
    uk_artist = make_artist_row("1", "A", "United Kingdom", "folk", 5, 7)
    new_export_path = write_artists_csv(tmp_path / "new.csv", uk_artist, "", "header")
    expected = [
        ("most_played", None, "A", 7),
        ("top_tags", "folk", None, 1),
        ("leaders", "folk", "A", 7),
        ("segment_tag", "folk", None, 1),
        ("countries", "United Kingdom", None, 5),
        ("countries", None, None, None),
    ]
    for _ in range(2):
        assert_same_rows(
            catalogue.export_report(spark, new_export_path, table_name), expected
        )
        assert_same_rows(
            spark.table(table_name).select("mbid"), [("1",), ("",), ("header",)]
        )


def test_upsert_keeps_latest_valid_record_per_id_and_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    unchanged_rows = [
        make_artist_row(None),
        make_artist_row(""),
        make_artist_row("2"),
        make_artist_row("2"),
    ]
    table.commit(
        create_local_df(
            spark,
            [
                *unchanged_rows,
                make_artist_row("1", "Old"),
                make_artist_row("1", "Older"),
            ],
            ARTISTS_SCHEMA,
        )
    )
    incoming_rows = [
        make_artist_row("1", name) for name in ("New", "Newest", "Shift,ed")
    ]
    incoming_rows += [make_artist_row(""), make_artist_row("3")]
    lines_df = read_lines(
        spark, write_artists_csv(tmp_path / "export.csv", *incoming_rows)
    )
    for _ in range(2):
        merged_df = catalogue.upsert_export(table, lines_df, f"{tmp_path}/rejected")
        assert_same_rows(
            merged_df,
            [*unchanged_rows, make_artist_row("1", "Newest"), make_artist_row("3")],
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected").select("line_no"), [(4,), (5,)]
    )


def test_row_ids_are_unique_and_stable(spark, data_dir):
    artists_df = plans.artists_with_row_ids(spark, data_dir)
    rows = artists_df.collect()
    source_rows = map(
        itemgetter(*artists_df.columns[1:]), read_rows(data_dir, "artists")
    )
    assert Counter(row[1:] for row in rows) == Counter(source_rows)
    assert len({row.row_id for row in rows if row.row_id >= 0}) == len(rows)
    assert_same_rows(artists_df.repartition(3), rows)


@pytest.mark.parametrize(
    "query",
    [
        plans.top_tags_as_written,
        plans.top_tags_trimmed,
        plans.top_countries_by_listeners,
        plans.top_tag_leaders,
    ],
)
def test_rankings_are_sorted_descending(spark, odd_dir, query):
    metric_values = [row[1] for row in query(spark, odd_dir).collect()]
    assert metric_values == sorted(metric_values, reverse=True)


def test_top_home_tag_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(plans.top_home_tag(spark, sample_dir))
    assert "EqualTo(country_lastfm,United Kingdom)" in plan
    assert "ReadSchema: struct<country_lastfm:string,tags_lastfm:string>" in plan
    assert "TakeOrderedAndProject" in plan
