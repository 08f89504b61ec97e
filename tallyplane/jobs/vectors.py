"""Save and load a vector index for reuse across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyplane import files
from tallyplane.ml import HyperplaneModel
from tallyplane.operators.blocks import BucketStats
from tallyplane.operators.vector_index import INDEX_SCHEMA, VectorIndex
from tallyplane.sources.outputs import save_stage, write_result
from tallyplane.workspace import create_local_df

BUCKET_STATS_SCHEMA = "n_rows bigint, bucket_bound bigint"


def store_index(vectors: DataFrame, model: HyperplaneModel, path: str) -> None:
    """Hash valid vectors into ``<path>/vectors``, and save the model and bucket stats alongside."""
    spark = vectors.sparkSession
    index = VectorIndex.build(
        vectors, model.getPlanes(), lambda df: write_result(df, f"{path}/vectors")
    )
    write_result(
        create_local_df(spark, [index.census], BUCKET_STATS_SCHEMA), f"{path}/census"
    )
    save_stage(spark, model, f"{path}/model")


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by ``store_index``. Searching it does not rehash its vectors."""
    index_df = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/vectors")
    return VectorIndex(
        index_df, load_model(path).getPlanes(), _load_bucket_stats(spark, path)
    ).measured()


def _load_bucket_stats(spark: SparkSession, path: str) -> BucketStats | None:
    """Load the bucket statistics, or return None if the index was saved without them."""
    if not files.list_directory(spark, f"{path}/census"):
        return None
    (stats_row,) = (
        spark.read.schema(BUCKET_STATS_SCHEMA).parquet(f"{path}/census").collect()
    )
    return BucketStats(*stats_row)


def load_model(path: str) -> HyperplaneModel:
    """Load the model used to hash a saved index, including all its parameters."""
    return HyperplaneModel.load(f"{path}/model")
