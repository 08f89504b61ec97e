"""Incrementally maintained streaming aggregates.

Each micro-batch is aggregated independently and merged into a ``VersionedTable``, using the batch
ID as the version. A batch replayed after a restart is skipped if its version is already committed,
which gives exactly-once semantics. The table is the only state and can be queried at any time. No
state has to be evicted, so there is no watermark and late data is never dropped.

Every function returns a ``DataStreamWriter``. The caller sets the trigger and calls ``start``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.streaming import DataStreamWriter

from tallyplane.functions.dates import utc_month
from tallyplane.jobs.catalogue import PLAYS_COL, TAGS_COL
from tallyplane.jobs.prices import DISTRICT_KEY
from tallyplane.operators.least_squares import (
    FitSummary,
    LabeledPoints,
    summarize_points,
)
from tallyplane.operators.moments import merge_moment_tables, compute_moments
from tallyplane.operators.tags import explode_tags
from tallyplane.operators.tfidf import document_frequency
from tallyplane.sources.listings import parse_priced_listings
from tallyplane.sources.versioned import VersionedTable
from tallyplane.workspace import releasing_steps, create_local_df

MODEL_SCHEMA = "n bigint, weights array<double>, mse double, factors map<int, array<array<double>>>"

# Takes a micro-batch and the current table (None before the first commit); returns rows to commit.
UpdateFn = Callable[[DataFrame, DataFrame | None], DataFrame]


def update_table_incrementally(
    stream_df: DataFrame,
    table_path: str,
    update_fn: UpdateFn,
    partition_by: str | None = None,
) -> DataStreamWriter:
    """Overwrite the table, or the affected partitions, with ``update_fn``'s result per batch."""
    table = VersionedTable(stream_df.sparkSession, table_path, partition_by)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(
            update_fn(batch_df, table.read() if table.version() >= 0 else None),
            batch_id,
        )

    return _commit_once_per_batch(stream_df, table, commit_batch)


def _commit_once_per_batch(
    stream_df: DataFrame,
    table: VersionedTable,
    commit_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call ``commit_fn`` for each micro-batch that has not been committed to the table yet.

    The streaming checkpoint is stored in the table directory because its batch IDs are the
    table's versions, so neither is usable without the other.
    """

    @releasing_steps()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = table.version()
        if batch_id < version:
            raise RuntimeError(
                f"The table at {table.path} is ahead of the stream's checkpoint"
            )
        if batch_id > version:
            commit_fn(batch_df, batch_id)

    checkpoint_path = f"{table.path}/stream_checkpoint"
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def price_moments(lines: DataFrame, table_path: str) -> DataStreamWriter:
    """Maintain price ``n``, ``mean`` and ``variance`` per ``district`` from listing lines."""

    def update_moments(batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        moments_df = compute_moments(
            parse_priced_listings(batch_df, "district"), "price", DISTRICT_KEY
        )
        return (
            moments_df
            if existing_df is None
            else merge_moment_tables(existing_df, moments_df, DISTRICT_KEY)
        )

    return update_table_incrementally(lines.select("line"), table_path, update_moments)


def tag_counts(artists: DataFrame, table_path: str) -> DataStreamWriter:
    """Maintain ``count_tag`` and ``max_scrobbles`` per ``tag`` from artist rows.

    Each micro-batch writes aggregates only for the tags it contains.
    """
    table = VersionedTable(artists.sparkSession, table_path)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_tag = explode_tags(batch_df, TAGS_COL).groupBy("tag")
        totals_df = by_tag.agg(
            count("*").alias("count_tag"), F.max(PLAYS_COL).alias("max_scrobbles")
        )
        table.merge(
            totals_df, ["tag"], {"count_tag": "sum", "max_scrobbles": "max"}, batch_id
        )

    return _commit_once_per_batch(
        artists.select(TAGS_COL, PLAYS_COL), table, commit_batch
    )


def monthly_document_frequency(reviews: DataFrame, table_path: str) -> DataStreamWriter:
    """Maintain the document frequency ``df`` per ``token`` and UTC posting ``month_start``.

    Each micro-batch rewrites only the month partitions it has reviews for, however old they are.
    """

    def update_frequencies(
        batch_df: DataFrame, existing_df: DataFrame | None
    ) -> DataFrame:
        frequencies_df = document_frequency(batch_df, "review", "month_start")
        if existing_df is None:
            return frequencies_df
        months = batch_df.agg(collect_set("month_start")).first()[0]
        combined_df = existing_df.filter(col("month_start").isin(months)).unionByName(
            frequencies_df
        )
        return combined_df.groupBy("month_start", "token").agg(F.sum("df").alias("df"))

    dated_df = reviews.select(
        utc_month("posted_at").alias("month_start"), "review"
    ).dropna()
    return update_table_incrementally(
        dated_df, table_path, update_frequencies, partition_by="month_start"
    )


def fit_streaming_least_squares(
    points: LabeledPoints, table_path: str
) -> DataStreamWriter:
    """Maintain one row with ``n`` and the least-squares ``weights`` and ``mse`` over all points.

    The row also stores the sufficient statistics, so no point is read twice. ``weights`` and
    ``mse`` are null while the fit is underdetermined.
    """

    def update_model(batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        summary = summarize_points(LabeledPoints(batch_df, points.dimension))
        if existing_df is not None:
            previous_row = existing_df.first()
            factors = {
                size: np.array(rows) for size, rows in previous_row.factors.items()
            }
            summary += FitSummary(previous_row.n, summary.n_weights, factors)
        weights, mse = summary.best_fit()
        weights_list = None if weights is None else weights.tolist()
        model_row = (
            summary.n,
            weights_list,
            mse,
            {size: f.tolist() for size, f in summary.factors.items()},
        )
        return create_local_df(batch_df.sparkSession, [model_row], MODEL_SCHEMA)

    return update_table_incrementally(
        points.rows.select("features", "label"), table_path, update_model
    )
