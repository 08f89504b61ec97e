"""Parameter tuning and diagnostics for hyperplane locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode_outer,
    try_divide,
)

from tallyplane.functions.hyperplanes import MAX_BAND_PLANES, Hyperplanes
from tallyplane.functions.matrices import splitmix64_mix
from tallyplane.operators.blocks import (
    VectorBlock,
    assign_cells,
    compare_cells,
    try_broadcast_compare,
)
from tallyplane.operators.close_pairs import NeighborSearch, close_pairs
from tallyplane.workspace import ScratchSpace, materialize, create_local_df

TARGET_RECALL = 0.98
# Approximate spacing of parallel planes, in radii. This value best separates near pairs from
# distant ones over a wide range.
_PLANE_SPACING_RADII = 7
# Shuffling one index entry costs about as much as checking this many candidate pairs.
_PAIRS_PER_ENTRY = 400
# With this many counters, the sketch estimates the mean bucket size to within about 12%.
_COUNTERS = 128
_BAND_SIZES = np.arange(1, MAX_BAND_PLANES + 1)


def choose_planes(
    vectors_df: DataFrame,
    dimension: int,
    radius: float,
    recall: float = TARGET_RECALL,
    seed: int = 0,
    unit_length: bool = False,
) -> Hyperplanes:
    """Choose the lowest-cost hyperplanes that reach ``recall`` for pairs at distance ``radius``.

    Closer pairs become candidates with higher probability. This holds for any table size and any
    mix of vector norms, because the hash uses quantized Gaussian projections with random offsets.
    If all vectors have ``unit_length``, planes through the origin give the same guarantee with
    fewer bands.
    """
    if not 0 < radius < math.inf:
        raise ValueError("The radius must be positive and finite")
    euclidean_collision_prob = 1 - math.sqrt(2 / math.pi) / _PLANE_SPACING_RADII

    def sample_planes(n_bands: int, band_size: int) -> Hyperplanes:
        rng = np.random.RandomState(seed)
        bands = np.arange(n_bands * band_size) // band_size
        normals = rng.standard_normal((len(bands), dimension))
        if unit_length:
            return Hyperplanes(normals, bands)
        spacing = _PLANE_SPACING_RADII * radius
        return Hyperplanes(normals / spacing, bands, rng.uniform(0, 2, len(bands)))

    trial_buckets_df = vectors_df.select(
        sample_planes(1, MAX_BAND_PLANES).buckets(col("vector"))[0]
    )
    collision_prob = (
        unit_collision_probability(radius) if unit_length else euclidean_collision_prob
    )
    return sample_planes(*choose_bands(trial_buckets_df, collision_prob, recall))


def unit_collision_probability(radius: float) -> float:
    """Return the collision probability of two unit vectors at distance ``radius``.

    Vectors collide if they lie on the same side of a random plane through the origin.
    """
    if not 0 < radius < 2:
        raise ValueError(
            "A radius between vectors of length 1 must lie between 0 and 2"
        )
    return 1 - 2 * math.asin(radius / 2) / math.pi


def choose_bands(
    trial_buckets_df: DataFrame, collision_prob: float, recall: float
) -> tuple[int, int]:
    """Return the lowest-cost band count and planes per band that reach the target ``recall``.

    ``collision_prob`` is the per-plane collision probability of a target pair. ``trial_buckets_df``
    holds each vector's bucket in one maximum-size band; its bit prefixes are used to estimate
    bucket sizes for shorter bands.
    """
    if not 0 < recall < 1:
        raise ValueError("The recall must lie between 0 and 1")
    n_bands = np.ceil(
        math.log1p(-recall) / np.log1p(-(min(collision_prob, 1 - 1e-9) ** _BAND_SIZES))
    )
    best_idx = np.argmin(
        n_bands * (_PAIRS_PER_ENTRY + _estimate_mean_bucket_sizes(trial_buckets_df))
    )
    return int(n_bands[best_idx]), int(_BAND_SIZES[best_idx])


def _estimate_mean_bucket_sizes(trial_buckets_df: DataFrame) -> np.ndarray:
    """Estimate the mean number of distinct vectors in a vector's bucket, for each band size.

    Uses an AMS sketch (Alon, Matias and Szegedy, 1996): each bucket adds its size, with a random
    sign, to one of a few counters. The sum of squared counters approximates the sum of squared
    bucket sizes.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((len(_BAND_SIZES), 2 * _COUNTERS), np.int64)
        for batch in batches:
            buckets = batch[0].to_numpy().view(np.uint64)
            for band_counters, band_size in zip(counters, _BAND_SIZES.tolist()):
                slots = splitmix64_mix((buckets << 64 - band_size) + band_size) % len(
                    band_counters
                )
                band_counters += np.bincount(
                    slots.view(np.int64), minlength=len(band_counters)
                )
        signed_counts = (counters[:, :_COUNTERS] - counters[:, _COUNTERS:]).ravel()
        totals = np.append(signed_counts, counters[0].sum())
        yield pa.record_batch({"slot": np.arange(len(totals)), "n": totals})

    partial_counts_df = trial_buckets_df.distinct().mapInArrow(
        sketch_partition, "slot long, n long"
    )
    totals = partial_counts_df.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slot_totals = np.bincount(
        totals["slot"], totals["n"], minlength=len(_BAND_SIZES) * _COUNTERS + 1
    )
    signed_counts = slot_totals[:-1].reshape(-1, _COUNTERS)
    n_vectors = slot_totals[-1]
    return np.square(signed_counts).sum(axis=1) / max(n_vectors, 1)


def compute_plane_balance(
    hashed_df: DataFrame, signature_col: str, planes: Hyperplanes
) -> DataFrame:
    """Count the hashed vectors on each side of each plane.

    Returns ``plane_no``, ``normal``, ``n``, ``n_positive`` and ``n_negative``.
    """
    counts_df = (
        hashed_df.select(posexplode_outer(signature_col).alias("plane_no", "hash"))
        .groupBy("plane_no")
        .agg(count("hash").alias("n"), count_if(col("hash") > 0).alias("n_positive"))
    )
    normals_df = create_local_df(
        hashed_df.sparkSession,
        enumerate(planes.normals),
        "plane_no int, normal array<double>",
    )
    balance_df = normals_df.join(counts_df, "plane_no", "left").fillna(
        0, ["n", "n_positive"]
    )
    return balance_df.withColumn("n_negative", col("n") - col("n_positive"))


def build_bucket_index(vectors_df: DataFrame, planes: Hyperplanes) -> DataFrame:
    """Build an LSH index with one (``band``, ``bucket``, ``id``) row per vector and band."""
    entries_df = vectors_df.select(
        "id", posexplode_outer(planes.buckets(col("vector"))).alias("slot", "bucket")
    )
    return entries_df.select(
        get(lit(planes.band_labels), "slot").alias("band"), "bucket", "id"
    )


def compute_bucket_stats(index_df: DataFrame, planes: Hyperplanes) -> DataFrame:
    """Compute ``n_vectors``, ``n_buckets``, ``max_size`` and self-join cost ``n_pairs`` by band."""
    placeholder_rows = [(band, 0) for band in planes.band_labels]
    sizes_df = (
        index_df.groupBy("band", "bucket").agg(count("*").alias("size")).drop("bucket")
    )
    return (
        sizes_df.union(
            create_local_df(
                index_df.sparkSession, placeholder_rows, "band int, size bigint"
            )
        )
        .groupBy("band")
        .agg(
            F.sum("size").alias("n_vectors"),
            count_if(col("size") > 0).alias("n_buckets"),
            F.max("size").alias("max_size"),
            F.sum(expr("size * (size - 1) DIV 2")).alias("n_pairs"),
        )
    )


def evaluate_recall(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    planes: Hyperplanes,
    radius: float,
    band_counts: Sequence[int],
    bit_counts: Sequence[int],
) -> DataFrame:
    """Evaluate LSH settings that use the first ``n_bits`` planes of the first ``n_bands`` bands.

    Counts the query-vector pairs that are candidates (``n_candidates``), within the radius
    (``n_near``) and both (``n_found``), and computes the ``recall``. The ground truth is a
    brute-force comparison of every query with every vector, but tasks emit only counts.
    """
    if max(band_counts) > planes.n_bands:
        raise ValueError(f"There are only {planes.n_bands} bands")
    if max(bit_counts) > min(map(len, planes.band_planes)):
        raise ValueError(f"Not every band has {max(bit_counts)} planes")
    schema = (
        "n_bands int, n_bits int, n_candidates bigint, n_near bigint, n_found bigint"
    )

    def count_pairs(
        left: VectorBlock, right: VectorBlock, cell: int | None
    ) -> Iterator[pa.RecordBatch]:
        return _count_pairs_per_setting(
            left, right, cell, planes, radius, band_counts, bit_counts
        )

    single_bucket_planes = Hyperplanes([[0.0] * planes.dimension])
    counts_df = try_broadcast_compare(
        queries_df, vectors_df, single_bucket_planes, count_pairs, schema
    )
    if counts_df is None:
        bucketed_dfs = [
            df.selectExpr("*", "array(0L) AS buckets", "1D AS length")
            for df in (queries_df, vectors_df)
        ]
        with ScratchSpace() as scratch:
            entries_df = assign_cells(*bucketed_dfs, math.inf, scratch)
            counts_df = materialize(compare_cells(entries_df, count_pairs, schema))
    placeholder_rows = [
        (*setting, 0, 0, 0) for setting in product(band_counts, bit_counts)
    ]
    return (
        counts_df.union(
            create_local_df(vectors_df.sparkSession, placeholder_rows, schema)
        )
        .groupBy("n_bands", "n_bits")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_candidates", "n_near", "n_found")]
        )
        .withColumn("recall", try_divide("n_found", "n_near"))
    )


def _count_pairs_per_setting(
    left: VectorBlock,
    right: VectorBlock,
    cell: int | None,
    planes: Hyperplanes,
    radius: float,
    band_counts: Sequence[int],
    bit_counts: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    right = replace(right, ids=np.arange(len(right)))
    right_buckets = planes.bucket_matrix(right.vectors).T
    chunk_size = (1 << 22) // (len(right) + 1) + 1
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        chunk = replace(chunk, ids=np.arange(len(chunk)))
        left_buckets = planes.bucket_matrix(chunk.vectors).T
        is_near = np.zeros((len(chunk), len(right)), dtype=bool)
        for pairs in close_pairs(NeighborSearch(radius), chunk, right, cell):
            is_near[pairs["left_id"].to_numpy(), pairs["right_id"].to_numpy()] = True

        counts = []
        for n_bits in bit_counts:
            mask = (1 << n_bits) - 1
            is_candidate = np.zeros_like(is_near)
            for band in range(max(band_counts)):
                is_candidate |= np.equal.outer(
                    left_buckets[band] & mask, right_buckets[band] & mask
                )
                if band + 1 in band_counts:
                    pair_counts = map(
                        np.count_nonzero,
                        (is_candidate, is_near, is_candidate & is_near),
                    )
                    counts.append((band + 1, n_bits, *pair_counts))
        n_bands, n_bits, *totals = np.array(counts, dtype=np.int64).T
        yield pa.record_batch(
            [n_bands.astype(np.int32), n_bits.astype(np.int32), *totals],
            names=["n_bands", "n_bits", "n_candidates", "n_near", "n_found"],
        )
