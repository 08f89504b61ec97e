"""Loaders that prepare the standard review, point, vector and hyperplane tables for operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyplane.functions.hyperplanes import Hyperplanes
from tallyplane.operators.least_squares import LabeledPoints
from tallyplane.operators.neighbors import select_valid_vectors
from tallyplane.sources.lines import parse_quoted_csv
from tallyplane.sources.tables import load_table

NUM_POINT_FEATURES = 3
NUM_VECTOR_FEATURES = 32


def load_corpus(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load the reviews with non-null text."""
    reviews = load_table(spark, data_dir, "reviews")
    return reviews.filter(col("review").isNotNull()).select(
        "review_id", "review", *extra_cols
    )


def load_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw review lines into ``line_id`` and ``review`` columns."""
    return parse_quoted_csv(load_table(spark, data_dir, "review_lines"), ["review"])


def load_points(spark: SparkSession, data_dir: str) -> LabeledPoints:
    """Load the valid labelled points, keeping ``point_id``."""
    points = load_table(spark, data_dir, "labelled_points")
    return LabeledPoints.from_vectors(
        points, "x", "y", NUM_POINT_FEATURES, keep=["point_id"]
    )


def load_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid feature vectors."""
    vectors = load_table(spark, data_dir, "feature_vectors")
    return select_valid_vectors(vectors, "vec_id", "features", NUM_VECTOR_FEATURES)


def load_incoming_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid vectors from the ``incoming_vectors`` table."""
    vectors = load_table(spark, data_dir, "incoming_vectors")
    return select_valid_vectors(vectors, "item_id", "features", NUM_VECTOR_FEATURES)


def load_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid probe (query) vectors."""
    probes = load_table(spark, data_dir, "probe_vectors")
    return select_valid_vectors(probes, "probe_id", "features", NUM_VECTOR_FEATURES)


def load_planes(spark: SparkSession, data_dir: str, plane_set: str) -> Hyperplanes:
    """Load the hyperplanes in the given ``plane_set``."""
    planes = load_table(spark, data_dir, "hyperplanes")
    return Hyperplanes.from_table(planes.filter(col("plane_set") == plane_set))
