"""Similarity joins over sparse vectors, without densifying them.

Inputs have an ``id``, a valid sparse ``vector`` and its ``signature``. As with dense vectors,
candidates are pairs that share an LSH bucket. They are prefiltered using low-dimensional random
projections, which miss about one in 2,000 pairs at the radius boundary and fewer at smaller
distances. Exact distances are computed for the remaining pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyplane.functions.fields import evaluate_once
from tallyplane.functions.hyperplanes import MAX_BAND_PLANES
from tallyplane.functions.sketches import quantize_vector
from tallyplane.functions.sparse import SparseHyperplanes, sparse_distance
from tallyplane.functions.vectors import length
from tallyplane.operators.close_pairs import NeighborSearch
from tallyplane.operators.hash_tuning import (
    TARGET_RECALL,
    choose_bands,
    unit_collision_probability,
)
from tallyplane.operators.vector_index import find_candidate_pairs, join_pair_vectors
from tallyplane.workspace import ScratchSpace

_PROJECTED_DIMENSION = 64
_PREFILTER_RADIUS_FACTOR = 1.3


def choose_sparse_planes(
    vectors: DataFrame, radius: float, recall: float = TARGET_RECALL, seed: int = 0
) -> SparseHyperplanes:
    """Choose the cheapest hyperplanes that achieve ``recall`` at ``radius`` for unit vectors."""
    trial_planes = SparseHyperplanes(1, MAX_BAND_PLANES, seed)
    buckets = vectors.select(trial_planes.signature(col("vector")).alias("signature"))
    buckets = buckets.select(trial_planes.buckets_of(col("signature"))[0])
    return SparseHyperplanes(
        *choose_bands(buckets, unit_collision_probability(radius), recall), seed
    )


def sparse_similarity_join(
    left: DataFrame, right: DataFrame | None, planes: SparseHyperplanes, radius: float
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``distance`` of candidate pairs closer than ``radius``.

    If ``right`` is None, each pair within ``left`` appears once, with the smaller id on the left.
    """
    with ScratchSpace() as scratch:
        left_projected = scratch.store(_project_vectors(left, planes))
        right_projected = (
            None if right is None else scratch.store(_project_vectors(right, planes))
        )
        candidates = find_candidate_pairs(
            left_projected,
            right_projected,
            NeighborSearch(
                _PREFILTER_RADIUS_FACTOR * radius, earlier_only=right_projected is None
            ),
        )
    if right is None:
        candidates = candidates.toDF("right_id", "left_id")
        right = left
    distance = evaluate_once(
        sparse_distance(col("left_vector"), col("right_vector"))
    ).alias("distance")
    pairs = join_pair_vectors(candidates, left, right).select(
        "left_id", "right_id", distance
    )
    return pairs.filter(col("distance") < radius)


def _project_vectors(vectors: DataFrame, planes: SparseHyperplanes) -> DataFrame:
    projected = vectors.select(
        "id",
        planes.buckets_of(col("signature")).alias("buckets"),
        evaluate_once(planes.projection(col("vector"), _PROJECTED_DIMENSION)).alias(
            "vector"
        ),
    )
    return projected.select(
        "*",
        quantize_vector(col("vector"), _PROJECTED_DIMENSION).alias("sketch"),
        length("vector", _PROJECTED_DIMENSION).alias("length"),
    )
