"""Link each incoming vector to its nearest earlier neighbor and add it to a persisted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tallyplane.jobs.vectors import load_index
from tallyplane.operators.close_pairs import NeighborSearch
from tallyplane.operators.joins import lookup_join
from tallyplane.operators.vector_index import INDEX_SCHEMA, VectorIndex
from tallyplane.sources.outputs import write_result
from tallyplane.workspace import materialize, releasing_steps

LINK_SCHEMA = "id bigint, source string, match_id bigint, distance double"


def link_incoming_vectors(
    vectors: DataFrame, index_path: str, radius: float, table_path: str
) -> DataStreamWriter:
    """Append a row per incoming vector with its nearest candidate within ``radius``, or nulls.

    ``vectors`` is a stream from ``select_valid_vectors`` whose micro-batches arrive in ID order.
    ``source`` is ``stored`` for a match in the base index and ``arrived`` for a streamed vector
    with a smaller ID. Ties are broken in favor of the base index, then by the smaller ID.

    Each micro-batch writes its own partition of the links table and of the index, so nothing is
    rebuilt and replays after a restart are idempotent. The index is scanned for every batch, but
    only entries in that batch's buckets are shuffled.
    """
    spark = vectors.sparkSession
    base_index = load_index(spark, index_path)
    arrivals_path = f"{index_path}/arrivals"

    @releasing_steps()
    def link_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_path = f"{arrivals_path}/batch_no={batch_id}"
        batch_index = VectorIndex.build(
            batch_df, base_index.planes, lambda df: write_result(df, partition_path)
        )
        arrivals_df = spark.read.schema(f"{INDEX_SCHEMA}, batch_no bigint").parquet(
            arrivals_path
        )
        previous_df = arrivals_df.filter(col("batch_no") != batch_id).drop("batch_no")
        stream_matches_df = batch_index.search(
            VectorIndex(previous_df, base_index.planes),
            NeighborSearch(radius, 1, earlier_only=True),
            also_here=True,
        )
        candidates_df = batch_index.search(
            base_index, NeighborSearch(radius, 1)
        ).withColumn("arrived", lit(False))
        candidates_df = candidates_df.union(
            stream_matches_df.withColumn("arrived", lit(True))
        )
        best_match = F.min(
            _build_match_struct(col("distance"), col("arrived"), col("right_id"))
        ).alias("best")
        best_matches_df = materialize(
            candidates_df.groupBy(col("left_id").alias("first")).agg(best_match)
        )

        duplicate_match = when(
            col("id") != col("first"),
            _build_match_struct(lit(0.0), lit(True), col("first")),
        )
        match = least("best", duplicate_match)
        links_df = lookup_join(
            batch_index.rows.select("id", "first"), best_matches_df, ["first"], "left"
        ).select(
            "id",
            when(match["arrived"], "arrived")
            .when(~match["arrived"], "stored")
            .alias("source"),
            match["id"].alias("match_id"),
            match["distance"].alias("distance"),
        )
        write_result(links_df, f"{table_path}/batch_no={batch_id}")

    writer = vectors.writeStream.foreachBatch(link_batch)
    return writer.option("checkpointLocation", f"{table_path}/_checkpoint")


def _build_match_struct(distance: Column, arrived: Column, match_id: Column) -> Column:
    """Build a match struct whose field order sorts the best match first."""
    return struct(
        distance.alias("distance"), arrived.alias("arrived"), match_id.alias("id")
    )


def read_links(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all links written by ``link_incoming_vectors``."""
    return spark.read.schema(LINK_SCHEMA).parquet(table_path).drop("batch_no")
