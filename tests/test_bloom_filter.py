"""Tests for the Bloom filter that pre-filters a table before a join."""

from pyspark.sql.functions import col

from tallyplane.operators import joins
from tallyplane.workspace import create_local_df
from tests.helpers import assert_same_rows


def test_no_false_negatives_and_low_false_positive_rate(spark, monkeypatch):
    # Ten keys per word matches the load factor of the full-size filter with ten million keys.
    monkeypatch.setattr(joins, "FILTER_WORDS", 1000)
    df = spark.range(200_000)
    keys_df = df.filter("id % 20 = 0").select(col("id").cast("int"))
    filtered_df = joins.apply_bloom_filter(df, keys_df)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 != 0)"
    ).first()
    assert true_positives == 10_000 and false_positives < 0.08 * 190_000


def test_saturated_filter_keeps_all_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    assert (
        joins.apply_bloom_filter(spark.range(5000), spark.range(5000)).count() == 5000
    )


def test_handles_null_keys_duplicate_keys_and_column_name_collisions(spark):
    rows = [(None, "a", 1), (None, "a", 1), (2, None, 2), (3, "c", 3)]
    df = create_local_df(spark, rows, "id long, name string, _word int")
    keys_df = df.filter("_word < 3").drop("_word")
    assert_same_rows(joins.apply_bloom_filter(df, keys_df), rows[:3])
    assert_same_rows(joins.apply_bloom_filter(df, keys_df.limit(0)), [])
