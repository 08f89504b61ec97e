"""Streaming scoring and matching, with exactly-once appends to a Parquet table.

For functions that return a ``DataStreamWriter``, the caller sets the trigger and calls ``start``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when
from pyspark.sql.streaming import DataStreamWriter

from tallyplane.functions.dates import utc_date
from tallyplane.functions.fields import is_finite
from tallyplane.functions.hyperplanes import Hyperplanes
from tallyplane.ml import LinearModel
from tallyplane.operators.blocks import BroadcastVectors
from tallyplane.operators.close_pairs import PAIR_SCHEMA, NeighborSearch, close_pairs
from tallyplane.operators.vector_index import VectorIndex
from tallyplane.sources.outputs import write_result
from tallyplane.workspace import releasing_steps

MATCH_SCHEMA = "vec_id bigint, probe_id bigint, distance double"


def score_points(
    points: DataFrame, model_path: str, table_path: str
) -> DataStreamWriter:
    """Score points with a saved ``LinearModel`` and append them, skipping invalid vectors."""
    model = LinearModel.load(model_path).setParams(handleInvalid="skip")
    writer = model.transform(points).writeStream.format("parquet")
    return writer.options(
        path=table_path, checkpointLocation=f"{table_path}/_checkpoint"
    )


def compute_daily_error(
    scored_df: DataFrame, time_col: str, label_col: str
) -> DataFrame:
    """Compute ``n_scored``, ``n_labelled`` and labeled-row ``mse`` per UTC day ``observed_on``."""
    label = col(label_col)
    squared_error = when(is_finite(label), F.pow(col("prediction") - label, 2))
    return scored_df.groupBy(utc_date(time_col).alias("observed_on")).agg(
        count("*").alias("n_scored"),
        count(squared_error).alias("n_labelled"),
        avg(squared_error).alias("mse"),
    )


def match_vectors(
    vectors: DataFrame,
    probes: DataFrame,
    planes: Hyperplanes,
    radius: float,
    table_path: str,
) -> DataStreamWriter:
    """Append the nearest candidate probe within ``radius`` for each incoming vector.

    Both inputs come from ``select_valid_vectors``. Each micro-batch overwrites its own partition,
    so replays after a restart are idempotent. The probes are hashed once, and if they are small
    enough to broadcast, no batch is shuffled.
    """
    broadcast_probes = BroadcastVectors.of(probes, planes, is_left=False)
    probe_index = (
        VectorIndex.build(probes, planes) if broadcast_probes is None else None
    )

    @releasing_steps()
    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        if broadcast_probes is None:
            nearest_df = VectorIndex.build(batch_df, planes).nearest_in(
                probe_index, 1, radius
            )
        else:
            nearest_df = broadcast_probes.compare_with(
                batch_df, partial(close_pairs, NeighborSearch(radius, 1)), PAIR_SCHEMA
            )
        matches_df = nearest_df.selectExpr(
            "left_id AS vec_id", "right_id AS probe_id", "distance"
        )
        write_result(matches_df, f"{table_path}/batch_no={batch_id}")

    writer = vectors.writeStream.foreachBatch(append_matches)
    return writer.option("checkpointLocation", f"{table_path}/_checkpoint")


def read_matches(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all matches written by ``match_vectors``."""
    return spark.read.schema(MATCH_SCHEMA).parquet(table_path).drop("batch_no")
