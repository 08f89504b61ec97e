"""Top-k, arg-max and row numbering. No operator moves a whole group or table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyplane.operators.joins import lookup_join
from tallyplane.workspace import checkpoint, materialize, create_local_df

SortOrder = Sequence[Column | str]


def build_descending_order(metric_col: str, *tie_breakers: str) -> list[Column]:
    """Build the standard ranking order: metric descending, tie-breakers ascending, nulls last."""
    return [desc_nulls_last(metric_col), *map(asc_nulls_last, tie_breakers)]


def top_k_rows(
    df: DataFrame, order: SortOrder, k: int, rank_col: str | None = None
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, optionally with a 1-based rank."""
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # An unpartitioned window is safe here because it sees at most k rows.
    return top.withColumn(rank_col, row_number().over(Window.orderBy(*order)))


def top_groups_by_sum(
    df: DataFrame, key: str, metric_col: str, total_col: str, k: int
) -> DataFrame:
    """Return the ``k`` values of ``key`` with the highest sum of ``metric_col``."""
    totals = df.groupBy(key).agg(F.sum(metric_col).alias(total_col))
    return top_k_rows(totals, build_descending_order(total_col, key), k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, optionally with a 1-based rank.

    Spark also applies the limit before the shuffle (for ``k`` up to its window group limit, 1000 by
    default), so even the largest group shuffles only ``k`` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top = df.withColumn("_place", rank).filter(col("_place") <= k)
    return (
        top.drop("_place")
        if rank_col is None
        else top.withColumnRenamed("_place", rank_col)
    )


def head_and_tail(
    df: DataFrame, keys: Sequence[str], order_col: str, k: int
) -> DataFrame:
    """Return each group's first and last ``k`` rows, labeled ``head`` or ``tail`` in ``side``."""
    head = top_k_per_group(df, keys, [asc(order_col)], k)
    tail = top_k_per_group(df, keys, [desc(order_col)], k)
    return head.select(lit("head").alias("side"), "*").unionByName(
        tail.select(lit("tail").alias("side"), "*")
    )


def max_per_group(df: DataFrame, keys: Sequence[str], metric_col: str) -> DataFrame:
    """Return the maximum ``metric_col`` per group. Groups with only nulls are omitted."""
    non_null_df = df.filter(col(metric_col).isNotNull())
    return non_null_df.groupBy(*keys).agg(F.max(metric_col).alias(metric_col))


def filter_to_group_max(
    df: DataFrame, keys: Sequence[str], metric_col: str
) -> DataFrame:
    """Keep the rows whose ``metric_col`` equals the group maximum, including all ties.

    Joins to the maxima instead of ranking in a window, which would put all ties in one task.
    """
    return lookup_join(
        df, materialize(max_per_group(df, keys, metric_col)), [*keys, metric_col]
    )


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Prepend a unique, non-negative id. Ids are nondeterministic, so materialize before use."""
    return df.select(monotonically_increasing_id().alias(id_col), "*")


def with_row_numbers(df: DataFrame, number_col: str) -> DataFrame:
    """Prepend consecutive 1-based row numbers in the current partition and row order."""
    checkpointed = checkpoint(
        with_row_ids(df, "_id").withColumn("_partition", spark_partition_id())
    )
    partition_stats = (
        checkpointed.groupBy("_partition").agg(F.min("_id"), count("*")).collect()
    )
    offsets, next_number = [], 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_number - first_id))
        next_number += row_count
    offsets_df = create_local_df(
        df.sparkSession, offsets, "_partition int, _offset bigint"
    )
    return checkpointed.join(broadcast(offsets_df), "_partition").select(
        (col("_id") + col("_offset")).alias(number_col), *df.columns
    )


def sort_with_salt(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally, salting by partition id so that tied rows do not all land in one task."""
    salted = df.withColumn("_source", spark_partition_id())
    return salted.orderBy(*order, "_source").drop("_source")


def sort_with_row_numbers(
    df: DataFrame, order: SortOrder, number_col: str
) -> DataFrame:
    """Sort globally and prepend 1-based row numbers, using a single range shuffle."""
    return with_row_numbers(sort_with_salt(df, order), number_col)
