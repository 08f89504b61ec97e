"""Approximate heavy hitters of a column, using fixed-size sketches instead of exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyplane.operators.ranking import build_descending_order, top_k_rows
from tallyplane.workspace import ScratchSpace

SKETCH_MAP_SIZE = 1 << 17
# A frequent-items sketch has a load factor of 0.75, and its error is at most 3.5 times the
# number of rows per slot (Anderson et al., 2017).
_LOAD_FACTOR = 0.75
_ERROR_FACTOR = 3.5
# A sketch is exact until it is full. Allow eight standard errors on its estimated distinct count.
_DISTINCT_MARGIN = 1.4
_MERGE_TASKS = 256
_MAP_GROWTH_FACTOR = 16


def approx_top_values(
    df: DataFrame,
    value_col: str,
    k: int,
    tolerance: float,
    slots: int = SKETCH_MAP_SIZE,
) -> DataFrame:
    """Return the approximate ``k`` most frequent non-null values, each with a count ``estimate``.

    Each sketch has ``slots`` counters (a power of two), regardless of cardinality. Values are
    hash-partitioned across as many sketches as needed to keep every estimate within the relative
    ``tolerance``. One sketch is enough if the top values are much more frequent than the rest.
    """
    values_df = df.select(col(value_col).alias("item")).filter(col("item").isNotNull())
    scratch, n_sketches = ScratchSpace(), 1
    while True:
        sketches_df = scratch.store(_build_sketches(values_df, n_sketches, k, slots))
        top_df = top_k_rows(
            sketches_df.select(inline("top")),
            build_descending_order("count", "item"),
            k,
        )
        kth_count = top_df.agg(
            when(count("*") == k, F.min("count")).otherwise(0)
        ).scalar()
        if sketches_df.filter(
            col("error") > tolerance * (kth_count - col("error"))
        ).isEmpty():
            return top_df.toDF(value_col, "estimate")
        scratch.release(sketches_df)
        n_sketches *= _MAP_GROWTH_FACTOR


def _build_sketches(
    values_df: DataFrame, n_sketches: int, k: int, slots: int
) -> DataFrame:
    """Return one row per sketch with its ``top`` items, their counts and an ``error`` bound."""
    max_items = int(slots * _LOAD_FACTOR)
    sketch_id = pmod(xxhash64("item"), n_sketches).alias("owner")
    partial_df = values_df.groupBy(sketch_id, spark_partition_id() % _MERGE_TASKS).agg(
        expr(f"approx_top_k_accumulate(item, {max_items})").alias("sketch"),
        hll_sketch_agg(xxhash64("item"), 9).alias("distinct"),
        count("*").alias("rows"),
    )
    may_be_full = (
        hll_sketch_estimate(hll_union_agg("distinct")) * _DISTINCT_MARGIN > max_items
    )
    return partial_df.groupBy("owner").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {k}) AS top"
        ),
        when(may_be_full, _ERROR_FACTOR * F.sum("rows") / slots)
        .otherwise(0)
        .alias("error"),
    )
