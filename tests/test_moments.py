"""Tests for mergeable summary statistics and the price jobs."""

from statistics import fmean, pvariance

import pytest

from tallyplane import files
from tallyplane.jobs import prices
from tallyplane.operators import joins
from tallyplane.operators.moments import (
    merge_moment_tables,
    merge_moments,
    compute_moments,
    find_outliers,
)
from tallyplane.sources.tables import LINES_SCHEMA
from tallyplane.workspace import create_local_df
from tests.helpers import assert_same_rows, read_output_lines
from tests.odd_tables import listing

SUMMARY_SCHEMA = "district string, n bigint, mean double, variance double"


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_merge_moments_is_numerically_stable_for_large_means(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    chunks = [[10**13 + start + step for step in range(0, 8, 2)] for start in range(50)]
    rows = [(None, len(chunk), fmean(chunk), pvariance(chunk)) for chunk in chunks]
    values = sum(chunks, [])
    expected = (len(values), fmean(values), pvariance(values))
    summaries_df = create_local_df(spark, rows, SUMMARY_SCHEMA)
    assert_same_rows(merge_moments(summaries_df), [expected], tolerance=1e-12)
    assert_same_rows(
        merge_moments(summaries_df, ["district"]), [(None, *expected)], tolerance=1e-12
    )


def test_merge_moment_tables_upserts_by_key(spark):
    left_df = create_local_df(
        spark, [(None, 2, 150, 2500), ("a", 1, 5, 0)], SUMMARY_SCHEMA
    )
    right_df = create_local_df(
        spark, [(None, 2, 30, 900), ("b", 1, 6, 0)], SUMMARY_SCHEMA
    )
    expected = [(None, 4, 90, 5300), ("a", 1, 5, 0), ("b", 1, 6, 0)]
    assert_same_rows(merge_moment_tables(left_df, right_df, ["district"]), expected)


def test_constant_values_have_zero_variance_and_no_outliers(spark):
    df = spark.range(0, 1001, 1, 7).selectExpr("1 AS key", "1.1e20D / 3 AS value")
    assert compute_moments(df, "value").first() == (1001, 1.1e20 / 3, 0)
    assert find_outliers(df, "value", ["key"], 0.0).isEmpty()


@pytest.mark.parametrize(
    ("fields", "expected"),
    [
        (
            ["100", "200", "0", "060", "-7", "12.0", " 7", "price", ""],
            (4, 90.0, 5300.0),
        ),
        ([10**30, 3 * 10**30], (2, 2e30, 1e60)),
        (["price"], (0, None, None)),
    ],
)
def test_price_jobs_overwrite_single_line_output(spark, tmp_path, fields, expected):
    input_path = tmp_path / "listings.csv"
    output_path = tmp_path / "out"
    input_path.write_text("\n".join(["short,line", *map(listing, fields)]))
    for job, num_columns in [(prices.price_mean, 2), (prices.price_variance, 3)]:
        assert_same_rows(
            job(spark, str(input_path), str(output_path)), [expected[:num_columns]]
        )
        (output_line,) = read_output_lines(output_path)
        assert (None if output_line == "null" else float(output_line)) == pytest.approx(
            expected[num_columns - 1]
        )


def test_every_line_is_either_returned_or_rejected(spark, tmp_path):
    rows = [
        (7, "a.csv", 1, listing("price")),
        (8, "a.csv", 2, listing(5)),
        (9, "a.csv", 3, ""),
    ]
    prices_df = prices.extract_prices(
        create_local_df(spark, rows, LINES_SCHEMA), str(tmp_path)
    )
    assert_same_rows(prices_df.select("line_id", "price"), [(8, 5)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), [rows[0], rows[2]])


def make_listing_lines_df(spark, file_name, *listing_prices):
    lines = [(file_name, listing(price, "Quay")) for price in listing_prices]
    return create_local_df(spark, lines, "file_name string, line string")


def test_each_file_is_merged_exactly_once_after_failed_commit(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return prices.DistrictSummaryTable(spark, str(tmp_path))

    archive_df = create_local_df(
        spark, [("Quay", 2, 150, 2500), ("Void", 0, None, None)], SUMMARY_SCHEMA
    )
    first_df = make_listing_lines_df(spark, "a.csv", 0)
    second_df = make_listing_lines_df(spark, "b.csv", 60)
    open_table().create(archive_df)
    open_table().merge_files(first_df)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_text", lambda *_: 1 / 0)
        open_table().merge_files(second_df)
    open_table().merge_files(first_df)
    assert open_table().read().first().n == 3

    for _ in range(2):
        open_table().create(archive_df)
        open_table().merge_files(first_df.union(second_df))
        assert_same_rows(open_table().read(), [("Quay", 4, 90, 5300)])


def test_merge_files_initializes_table_without_an_archive(spark, tmp_path):
    table = prices.DistrictSummaryTable(spark, str(tmp_path))
    table.merge_files(make_listing_lines_df(spark, "a.csv", 1, 3))
    assert_same_rows(table.read(), [("Quay", 2, 2, 1)])
