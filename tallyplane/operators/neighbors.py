"""Similarity joins, nearest-neighbor search and pair scoring over DataFrames of vectors.

Searches only compare *candidates*: vectors whose hashes match on all hyperplanes of at least one
LSH band. Distances are exact Euclidean distances, the radius is exclusive, and ties are broken by
the smaller id. Inputs come from ``select_valid_vectors`` and are not rehashed if they already have
a ``buckets`` column. Pairs are identified by ``left_id`` and ``right_id``. To search a DataFrame
more than once, reuse its ``VectorIndex``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyplane.functions.hyperplanes import Hyperplanes
from tallyplane.functions.vectors import (
    as_array,
    distance,
    is_valid_vector,
    vector_literal,
)
from tallyplane.operators.blocks import try_broadcast_compare
from tallyplane.operators.close_pairs import PAIR_SCHEMA, NeighborSearch, close_pairs
from tallyplane.operators.ranking import top_k_per_group, top_k_rows
from tallyplane.operators.vector_index import (
    NEAREST_FIRST_ORDER,
    VectorIndex,
    build_self_pairs,
    join_pair_vectors,
)
from tallyplane.workspace import materialize


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, dimension: int
) -> DataFrame:
    """Select the unique integer ``id`` and ``vector`` of rows with ``dimension`` finite values."""
    vectors = df.select(
        col(id_col).cast("bigint").alias("id"), as_array(df, vector_col).alias("vector")
    )
    return vectors.filter(is_valid_vector("vector", dimension))


def near_pairs(vectors: DataFrame, planes: Hyperplanes, radius: float) -> DataFrame:
    """Return each candidate pair in ``vectors`` within ``radius`` once, smaller id first."""
    return VectorIndex.build(vectors, planes).near_pairs(radius)


def similarity_join(
    left: DataFrame, right: DataFrame | None, planes: Hyperplanes, radius: float
) -> DataFrame:
    """Return each candidate pair within ``radius`` once, with its ``distance``.

    If ``right`` is None, ``left`` is self-joined: each vector is paired with itself, and all other
    pairs appear in both orders.
    """
    if right is None:
        return symmetrize_pairs(near_pairs(left, planes, radius), left)
    pairs = _search_if_small(left, right, planes, NeighborSearch(radius))
    if pairs is None:
        return VectorIndex.build(left, planes).join(
            VectorIndex.build(right, planes), radius
        )
    return pairs


def symmetrize_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the pairs in both orders, plus a self-pair for each vector."""
    symmetric_pairs = pairs.selectExpr(
        "stack(2, left_id, right_id, right_id, left_id)", "distance"
    )
    return build_self_pairs(vectors.select("id")).union(symmetric_pairs)


def find_nearest_neighbors(
    left: DataFrame,
    right: DataFrame,
    planes: Hyperplanes,
    k: int,
    radius: float = math.inf,
) -> DataFrame:
    """Return each left vector's ``k`` nearest candidates in ``right``, with ``neighbor_no``."""
    pairs = _search_if_small(left, right, planes, NeighborSearch(radius, k))
    if pairs is None:
        queries = VectorIndex.build(left, planes)
        index = VectorIndex.build(right, planes)
        return queries.nearest_in(index, k, radius)
    return top_k_per_group(pairs, ["left_id"], NEAREST_FIRST_ORDER, k, "neighbor_no")


def find_nearest_to_query(
    vectors: DataFrame, query: Sequence[float], planes: Hyperplanes, k: int
) -> DataFrame:
    """Return ``id``, ``distance`` and ``neighbor_no`` of the ``k`` candidates nearest to ``query``.

    Intended for a small number of hyperplanes. Runs as a single scan in the JVM, with no shuffle.
    """
    candidates = vectors.filter(planes.shares_bucket("vector", np.array(query)))
    distance_expr = distance("vector", "key", planes.dimension).alias("distance")
    scored = candidates.withColumn("key", vector_literal(query)).select(
        "id", distance_expr
    )
    return top_k_rows(scored, ["distance", "id"], k, "neighbor_no")


def neighbor_graph(
    vectors: DataFrame, planes: Hyperplanes, k: int, radius: float
) -> DataFrame:
    """Build the k-NN graph of candidates within ``radius``, with ``neighbor_no``; no self-loops."""
    return VectorIndex.build(vectors, planes).neighbor_graph(k, radius)


def _search_if_small(
    left: DataFrame, right: DataFrame, planes: Hyperplanes, search: NeighborSearch
) -> DataFrame | None:
    if not search.radius > 0:
        raise ValueError("The radius must be positive")
    return try_broadcast_compare(
        left, right, planes, partial(close_pairs, search), PAIR_SCHEMA
    )


def add_pair_distances(
    pairs: DataFrame, vectors: DataFrame, dimension: int
) -> DataFrame:
    """Append the ``distance`` between ``left_id`` and ``right_id``; null if a vector is missing."""
    distance_expr = distance("left_vector", "right_vector", dimension).alias("distance")
    return join_pair_vectors(pairs, vectors, vectors).select(
        *pairs.columns, distance_expr
    )


def add_pair_agreements(
    pairs: DataFrame, vectors: DataFrame, planes: Hyperplanes
) -> DataFrame:
    """Append ``agreement``, the fraction of matching hash bits; null if a vector is missing."""
    hashed = materialize(
        vectors.select("id", planes.buckets(col("vector")).alias("vector"))
    )
    agreement = planes.agreement(col("left_vector"), col("right_vector")).alias(
        "agreement"
    )
    return join_pair_vectors(pairs, hashed, hashed).select(*pairs.columns, agreement)
