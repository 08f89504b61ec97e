"""Mergeable summary statistics of a numeric column: ``n``, ``mean`` and population ``variance``.

Variance is never computed as ``E[x^2] - E[x]^2`` on raw values, which avoids catastrophic
cancellation when values are large and nearly constant. An empty summary has ``n`` 0 and a null
mean and variance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    greatest,
    grouping_id,
    lit,
    max_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallyplane.functions.fields import is_finite
from tallyplane.operators.joins import lookup_join
from tallyplane.workspace import materialize, create_local_df

MOMENT_COLUMNS = ("n", "mean", "variance")


def _moment_aggregates(value_col: str) -> list[Column]:
    value = col(value_col).cast("double")
    # Merging partial aggregates introduces rounding error even when all values are equal.
    is_constant = F.min(value) == F.max(value)
    return [
        count(value).alias("n"),
        when(is_constant, F.min(value)).otherwise(avg(value)).alias("mean"),
        when(is_constant, 0.0).otherwise(var_pop(value)).alias("variance"),
    ]


def compute_moments(
    df: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the moments of the non-null values per group, or for the whole table."""
    return df.groupBy(*keys).agg(*_moment_aggregates(value_col))


def rollup_moments(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Compute moments for every prefix of ``keys``; ``depth`` is the number of grouping keys.

    The grand total row (depth 0) is returned even if there are no values. Other empty groups are
    dropped.
    """
    placeholder_df = create_local_df(df.sparkSession, [(None,)], "value double").toDF(
        value_col
    )
    padded_df = df.select(*keys, value_col).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    depth = len(keys) - bit_count(grouping_id())
    moments_df = padded_df.rollup(*keys).agg(
        depth.alias("depth"), *_moment_aggregates(value_col)
    )
    return moments_df.filter((col("n") > 0) | (col("depth") == 0))


def merge_moments(moments_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge any number of summaries per group into the moments of their combined raw values.

    Empty summaries and those with a non-finite mean or variance are ignored. The first pass
    computes each group's mean, and the second aggregates the deviations from it.
    """
    cleaned_df = _nullify_invalid_moments(moments_df, keys)
    center = try_divide(F.sum(col("n") * col("mean")), F.sum("n")).alias("_centre")
    if not keys:
        return _pool_centered_moments(
            cleaned_df.withColumn("_centre", cleaned_df.agg(center).scalar()), keys
        )
    centers_df = materialize(
        cleaned_df.groupBy(*keys).agg(center, count("*").alias("_rows"))
    )
    return _pool_centered_moments(
        lookup_join(cleaned_df, centers_df, keys, usage=centers_df.drop("_centre")),
        keys,
    )


def merge_moment_tables(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two tables that each hold at most one summary per key, with a single shuffle."""
    combined_df = _nullify_invalid_moments(left_df.unionByName(right_df), keys)
    center = max_by("mean", "n").over(Window.partitionBy(*keys))
    return _pool_centered_moments(combined_df.withColumn("_centre", center), keys)


def _nullify_invalid_moments(moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_valid = (col("n") > 0) & is_finite(col("mean")) & is_finite(col("variance"))
    return moments_df.select(
        *keys, *[when(is_valid, col(name)).alias(name) for name in MOMENT_COLUMNS]
    )


def _pool_centered_moments(centered_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pool summaries around ``_centre``, a per-group reference value close to the group mean."""

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(col("n") * value), F.sum("n"))

    deviation = col("mean") - col("_centre")
    mean_offset = weighted_mean(deviation)
    between_variance = weighted_mean(deviation * deviation) - mean_offset * mean_offset
    return centered_df.groupBy(*keys).agg(
        coalesce(F.sum("n"), lit(0)).alias("n"),
        (F.max("_centre") + mean_offset).alias("mean"),
        (weighted_mean(col("variance")) + greatest(between_variance, lit(0.0))).alias(
            "variance"
        ),
    )


def find_outliers(
    df: DataFrame, value_col: str, keys: Sequence[str], z_threshold: float
) -> DataFrame:
    """Return rows whose absolute within-group z-score exceeds ``z_threshold``, with ``z_score``."""
    stats_df = compute_moments(df, value_col, keys).filter(col("variance") > 0)
    stats_df = materialize(
        stats_df.withColumnsRenamed({name: f"_{name}" for name in MOMENT_COLUMNS})
    )
    z_score = (col(value_col) - col("_mean")) / sqrt("_variance")
    return (
        lookup_join(df, stats_df, keys, usage=stats_df.select(*keys, "_n"))
        .select(*df.columns, z_score.alias("z_score"))
        .filter(F.abs("z_score") > z_threshold)
    )
