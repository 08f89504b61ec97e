"""Tests for skew-safe joins, row numbering and exact splits."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tallyplane.operators import joins, ranking, splits
from tallyplane.operators.splits import assign_folds, holdout_split
from tallyplane.workspace import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [("a", 1), ("a", 2), ("a", 1), ("a", 2), (None, 3)]),
        ("left", [("a", 1), ("a", 2), ("a", 1), ("a", 2), (None, 3), ("b", None)]),
        ("left_semi", [("a",), ("a",), (None,)]),
        ("left_anti", [("b",)]),
    ],
)
def test_salting_preserves_lookup_join_results(spark, how, expected):
    df = create_local_df(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    lookup_df = create_local_df(
        spark, [("a", 1), ("a", 2), (None, 3), ("c", 4)], "key string, value int"
    )
    joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, expected)
    assert "Broadcast" not in get_physical_plan(joined_df)


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_key_with_identical_rows_is_spread_across_partitions(spark):
    skewed_df = spark.range(0, 60_000, 1, 60).selectExpr("if(id % 2 = 0, 0, id) AS key")
    joined_df = joins.lookup_join(skewed_df, spark.range(60_000).toDF("key"), ["key"])
    assert joined_df.count() == 60_000
    assert get_max_partition_size(joined_df) < 15_000


def test_salted_join_supports_map_columns_and_dotted_names(spark):
    df = spark.range(3).selectExpr(
        "0L AS key", "map('a', id) AS extras", "id AS `odd.name`"
    )
    joined_df = joins.salted_join(df, spark.range(2).toDF("key"), ["key"])
    assert sorted(joined_df.collect(), key=lambda row: row[-1]) == df.collect()


@pytest.mark.usefixtures("no_broadcasts")
def test_row_numbering_splits_ties_across_partitions_and_writes_in_order(
    spark, tmp_path
):
    skewed_df = spark.range(0, 30_000, 1, 30).selectExpr(
        "if(id % 2 = 0, 500, id * 7919 % 1000) value"
    )
    numbered_df = ranking.sort_with_row_numbers(skewed_df, [desc("value")], "place")
    assert get_max_partition_size(numbered_df) < 8000
    numbered_df.write.parquet(f"{tmp_path}/chart")
    part_files = sorted((tmp_path / "chart").glob("part-*"))
    written_rows = [
        tuple(row.values())
        for path in part_files
        for row in pq.read_table(path).to_pylist()
    ]
    sorted_values = sorted((row.value for row in skewed_df.collect()), reverse=True)
    assert written_rows == list(enumerate(sorted_values, 1))


def test_group_max_keeps_ties_and_drops_null_values(spark):
    rows = [("a", 9), ("a", 9), ("a", 3), ("a", None), ("b", None), (None, 1)]
    df = create_local_df(spark, rows, "tag string, plays int")
    group_max_df = ranking.filter_to_group_max(df, ["tag"], "plays")
    assert_same_rows(group_max_df, [("a", 9), ("a", 9), (None, 1)])


KEY_SETS = {
    "one": [5],
    "ten": list(range(10)),
    "float trap": list(range(90)),
    "extremes": [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1],
    "nested clusters": sorted(
        {2**53 + 2**shift + i for shift in range(62) for i in range(300)}
    ),
}


@pytest.mark.parametrize("keys", KEY_SETS.values(), ids=KEY_SETS)
@pytest.mark.parametrize("tenths", [0, 1, 7, 10])
def test_holdout_split_is_exact(spark, keys, tenths):
    df = create_local_df(
        spark, zip(random.Random(0).sample(keys, len(keys))), "id bigint"
    )
    train_size = tenths * len(keys) // 10
    expected = [
        (key, "train" if rank < train_size else "test") for rank, key in enumerate(keys)
    ]
    assert_same_rows(holdout_split(df, "id", tenths / 10), expected)


@pytest.mark.parametrize(
    ("n", "folds", "sizes"),
    [
        (2, 5, [1, 1]),
        (10, 3, [4, 3, 3]),
        (300_002, 4, [75_001, 75_001, 75_000, 75_000]),
    ],
)
def test_fold_sizes_differ_by_at_most_one_with_larger_folds_first(
    spark, n, folds, sizes
):
    folds_df = assign_folds(spark.range(n), "id", folds)
    assert_same_rows(folds_df.groupBy("fold").count(), enumerate(sizes))


def test_folds_depend_on_the_seed_but_not_on_row_order(spark):
    df = spark.range(500)
    assignments = Counter(assign_folds(df, "id").collect())
    assert (
        Counter(assign_folds(df.orderBy(desc("id")).repartition(3), "id").collect())
        == assignments
    )
    assert Counter(assign_folds(df, "id", seed=1).collect()) != assignments


def test_materializing_keys_does_not_change_fold_assignment(spark, monkeypatch):
    expected = assign_folds(spark.range(500), "id").collect()
    monkeypatch.setattr(splits, "_STORED_KEY_BYTES", 0)
    assert_same_rows(assign_folds(spark.range(500), "id"), expected)


def test_holdout_split_rejects_non_integer_keys(spark):
    with pytest.raises(TypeError, match="must hold integers"):
        holdout_split(spark.range(3).selectExpr("id / 2 AS id"), "id")
