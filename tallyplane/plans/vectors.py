"""Locality-sensitive hashing (LSH) and similarity search queries over feature vectors.

Two hyperplane sets are provided. ``basic`` has four bands of one plane, so most pairs become
candidates. ``banded`` has eight bands of 24 planes and is selective enough for a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyplane.jobs.vectors import load_index, store_index
from tallyplane.ml import HyperplaneHasher, HyperplaneModel
from tallyplane.operators import hash_tuning, neighbors
from tallyplane.operators.vector_index import VectorIndex
from tallyplane.plans.inputs import (
    NUM_VECTOR_FEATURES,
    load_incoming_vectors,
    load_planes,
    load_probes,
    load_vectors,
)
from tallyplane.sources.outputs import save_stage
from tallyplane.sources.tables import load_table, save_table
from tallyplane.workspace import create_temp_database, new_temp_path, create_local_df

NUM_NEIGHBORS = 10
NUM_GRAPH_NEIGHBORS = 3
NUM_INDEX_NEIGHBORS = 5
# Distance thresholds for near-duplicate, closely related and same-topic vectors, respectively.
NEAR_DUPLICATE_RADIUS = 0.25
GRAPH_RADIUS = 0.35
TOPIC_RADIUS = 0.9
BAND_COUNT_GRID = (1, 2, 4, 8)
BIT_COUNT_GRID = (1, 2, 4, 8, 16)


def fitted_plane_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four hyperplanes with a fixed seed and report how evenly each splits the vectors."""
    features_df = load_table(spark, data_dir, "feature_vectors")
    hasher = HyperplaneHasher(
        numHashTables=4, seed=19, numFeatures=NUM_VECTOR_FEATURES, handleInvalid="skip"
    )
    model = hasher.fit(features_df)
    balance = hash_tuning.compute_plane_balance(
        model.transform(features_df), "signature", model.getPlanes()
    )
    return balance.withColumn("normal", col("normal").cast("array<int>"))


def basic_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute LSH signatures with the ``basic`` planes; invalid vectors get a null signature."""
    model = HyperplaneModel.from_planes(
        load_planes(spark, data_dir, "basic"), handleInvalid="keep"
    )
    features_df = load_table(spark, data_dir, "feature_vectors")
    return model.transform(features_df).select("vec_id", "signature")


def saved_model_signatures(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Compute LSH signatures with the ``banded`` planes, using a saved and reloaded model."""
    planes = load_planes(spark, data_dir, "banded")
    model_path = path or new_temp_path(spark, "planes")
    save_stage(
        spark, HyperplaneModel.from_planes(planes, handleInvalid="keep"), model_path
    )
    features_df = load_table(spark, data_dir, "feature_vectors")
    return (
        HyperplaneModel.load(model_path)
        .transform(features_df)
        .select("vec_id", "signature")
    )


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input pair's Euclidean distance; null if either vector is missing or invalid."""
    pairs = load_table(spark, data_dir, "vector_pairs")
    return neighbors.add_pair_distances(
        pairs, load_vectors(spark, data_dir), NUM_VECTOR_FEATURES
    )


def pair_agreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of matching ``banded`` signature bits for each input pair."""
    pairs = load_table(spark, data_dir, "vector_pairs")
    planes = load_planes(spark, data_dir, "banded")
    return neighbors.add_pair_agreements(pairs, load_vectors(spark, data_dir), planes)


def first_probe_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first valid probe's ten nearest neighbors among vectors sharing a ``basic`` bucket."""
    probe = load_probes(spark, data_dir).orderBy("id").first()
    if probe is None:
        return create_local_df(
            spark, [], "vec_id bigint, distance double, neighbor_no int"
        )
    vectors = load_vectors(spark, data_dir)
    planes = load_planes(spark, data_dir, "basic")
    neighbors_df = neighbors.find_nearest_to_query(
        vectors, probe.vector, planes, NUM_NEIGHBORS
    )
    return neighbors_df.withColumnRenamed("id", "vec_id")


def probe_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each probe's ten nearest neighbors among vectors sharing a ``basic`` bucket."""
    probes = load_probes(spark, data_dir)
    planes = load_planes(spark, data_dir, "basic")
    neighbors_df = neighbors.find_nearest_neighbors(
        probes, load_vectors(spark, data_dir), planes, NUM_NEIGHBORS
    )
    return neighbors_df.withColumnsRenamed(
        {"left_id": "probe_id", "right_id": "vec_id"}
    )


def probe_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all probe-vector pairs within distance 0.9 that share a ``basic`` bucket."""
    probes = load_probes(spark, data_dir)
    planes = load_planes(spark, data_dir, "basic")
    pairs = neighbors.similarity_join(
        probes, load_vectors(spark, data_dir), planes, TOPIC_RADIUS
    )
    return pairs.withColumnsRenamed({"left_id": "probe_id", "right_id": "vec_id"})


def banded_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct unordered vector pairs within distance 0.25 that share a ``banded`` bucket."""
    planes = load_planes(spark, data_dir, "banded")
    return neighbors.near_pairs(
        load_vectors(spark, data_dir), planes, NEAR_DUPLICATE_RADIUS
    )


def labelled_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unlabeled vectors to labeled near duplicates with a banded LSH join of two large tables."""
    features_df = load_table(spark, data_dir, "feature_vectors")
    unlabeled_df, labeled_df = (
        neighbors.select_valid_vectors(
            features_df.filter(predicate), "vec_id", "features", NUM_VECTOR_FEATURES
        )
        for predicate in (col("y").isNull(), col("y").isNotNull())
    )
    planes = load_planes(spark, data_dir, "banded")
    pairs = neighbors.similarity_join(
        unlabeled_df, labeled_df, planes, NEAR_DUPLICATE_RADIUS
    )
    return pairs.withColumnsRenamed(
        {"left_id": "unlabelled_id", "right_id": "labelled_id"}
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all ordered vector pairs within distance 0.25, using planes tuned to the data."""
    vectors = load_vectors(spark, data_dir)
    planes = hash_tuning.choose_planes(
        vectors, NUM_VECTOR_FEATURES, NEAR_DUPLICATE_RADIUS
    )
    return neighbors.similarity_join(vectors, None, planes, NEAR_DUPLICATE_RADIUS)


def neighbor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three nearest neighbors per vector within distance 0.35; a few may be missed."""
    vectors = load_vectors(spark, data_dir)
    planes = hash_tuning.choose_planes(vectors, NUM_VECTOR_FEATURES, GRAPH_RADIUS)
    graph = neighbors.neighbor_graph(vectors, planes, NUM_GRAPH_NEIGHBORS, GRAPH_RADIUS)
    return graph.withColumnsRenamed({"left_id": "vec_id", "right_id": "neighbor_id"})


def indexed_neighbors(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Find the five nearest candidates for each incoming vector in a persisted LSH index."""
    model = HyperplaneModel.from_planes(load_planes(spark, data_dir, "banded"))
    index_path = path or new_temp_path(spark, "index")
    store_index(load_vectors(spark, data_dir), model, index_path)
    index = load_index(spark, index_path)
    query_index = VectorIndex.build(
        load_incoming_vectors(spark, data_dir), index.planes
    )
    neighbors_df = query_index.nearest_in(index, NUM_INDEX_NEIGHBORS)
    return neighbors_df.withColumnsRenamed({"left_id": "item_id", "right_id": "vec_id"})


def bucket_report(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Report each band's skew and join cost from a persisted index of the ``banded`` buckets."""
    planes = load_planes(spark, data_dir, "banded")
    index = hash_tuning.build_bucket_index(load_vectors(spark, data_dir), planes)
    table_name = f"{database or create_temp_database(spark)}.buckets"
    saved_index = save_table(index.withColumnRenamed("id", "vec_id"), table_name)
    return hash_tuning.compute_bucket_stats(saved_index, planes)


def recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probes' candidate counts and recall for 20 combinations of bands and bits per band."""
    return hash_tuning.evaluate_recall(
        load_probes(spark, data_dir),
        load_vectors(spark, data_dir),
        load_planes(spark, data_dir, "banded"),
        TOPIC_RADIUS,
        BAND_COUNT_GRID,
        BIT_COUNT_GRID,
    )
