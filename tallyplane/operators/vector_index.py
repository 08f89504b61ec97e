"""A materialized locality-sensitive hashing (LSH) index, and neighbour searches between indexes.

A search processes each distinct vector once and shuffles only narrow entries: an id, two buckets
and a sketch (the quantized vector). Sketches prune nearly all candidates. The remaining id pairs
are deduplicated before their vectors are joined in to compute exact distances. Duplicate vectors
are added back last, by joining on ids.

Without a radius, sketches prune nothing in a bucket with at most ``k`` candidates. If most buckets
are that small, entries are first matched without their sketches.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from tallyplane.functions.hyperplanes import Hyperplanes
from tallyplane.functions.matrices import allows_overflow, to_matrix
from tallyplane.functions.sketches import quantize_vector
from tallyplane.functions.vectors import length
from tallyplane.operators.blocks import (
    BucketStats,
    assign_cells,
    compare_cells,
    estimate_fraction_over_k,
    join_quantized_vectors,
)
from tallyplane.operators.close_pairs import (
    PAIR_SCHEMA,
    SHORTLIST_SCHEMA,
    NeighborSearch,
    close_pairs,
    shortlist,
    uncontested_pairs,
)
from tallyplane.operators.joins import (
    BROADCAST_BYTES,
    KeyFrequencies,
    estimate_size_bytes,
    fits_broadcast,
    lookup_join,
    measure_size_if_small,
    prefilter_by_keys,
    get_shuffle_partitions,
)
from tallyplane.operators.ranking import top_k_per_group
from tallyplane.workspace import ScratchSpace, materialize

INDEX_SCHEMA = (
    "id bigint, first bigint, vector array<double>, buckets array<bigint>, sketch binary, "
    "length double"
)
NEAREST_FIRST_ORDER = ("distance", "right_id")
# In-memory overhead of an (id, vector) row, excluding the vector's elements.
_VECTOR_ROW_BYTES = 40
# Joining a sketch later shuffles its entry four times, so it only pays off if few entries need one.
MAX_CONTESTED_SHARE = 0.2


class VectorIndex(NamedTuple):
    """Rows matching ``INDEX_SCHEMA`` and the hyperplanes used to hash them.

    ``first`` is the smallest id with an identical vector. Only that canonical row has the remaining
    columns populated. ``census`` caches the bucket statistics of the canonical rows so that
    searches do not have to recompute them.
    """

    rows: DataFrame
    planes: Hyperplanes
    census: BucketStats | None = None

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        planes: Hyperplanes,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> VectorIndex:
        """Build an index from ``id`` and ``vector`` rows, computing ``buckets`` if it is absent."""
        # Group by a 128-bit hash instead of the vector to keep the grouped rows narrow.
        hash_cols = {"hash_a": xxhash64("vector"), "hash_b": xxhash64(lit(1), "vector")}
        hashed = vectors.withColumns(hash_cols)
        groups = hashed.groupBy(*hash_cols).agg(
            F.min("id").alias("first"), count("*").alias("n")
        )
        with ScratchSpace() as scratch:
            duplicate_groups = scratch.store(groups.filter("n > 1").drop("n"))
            joined = lookup_join(hashed, duplicate_groups, list(hash_cols), "left")
            canonical_id = coalesce("first", "id")
            vector = col("vector")
            deduplicated = joined.withColumn(
                "vector", when(col("id") == canonical_id, vector)
            )
            buckets = (
                col("buckets")
                if "buckets" in vectors.columns
                else planes.buckets(vector)
            )
            rows = deduplicated.select(
                "id",
                canonical_id.alias("first"),
                vector,
                buckets.alias("buckets"),
                quantize_vector(vector, planes.dimension).alias("sketch"),
                length("vector", planes.dimension).alias("length"),
            )
            return cls(store(rows), planes).measured()

    def measured(self) -> VectorIndex:
        """Return this index with ``census`` populated, scanning the rows only if it is missing."""
        return self._replace(census=self.census or BucketStats.of(self.distinct()))

    def distinct(self) -> DataFrame:
        """Return the canonical row for each distinct vector."""
        return self.rows.filter("id = first").drop("first")

    def search(
        self, other: VectorIndex | None, params: NeighborSearch, also_here: bool = False
    ) -> DataFrame:
        """Search the distinct vectors and return the matching pairs as ``PAIR_SCHEMA`` rows.

        This index is the left side and ``other`` is the right. This index is also included on the
        right if ``other`` is None or ``also_here`` is set.
        """
        left = self.distinct()
        dimension = self.planes.dimension
        right, stats = None, self.measured().census
        n_left = n_right = stats.n_rows
        if other is not None:
            right = other.distinct()
            stats = stats.plus(other.measured().census)
            n_right = stats.n_rows if also_here else stats.n_rows - n_left
        candidates = find_candidate_pairs(left, right, params, stats, also_here)
        sizes = [n * (_VECTOR_ROW_BYTES + 8 * dimension) for n in (n_left, n_right)]
        joined = join_pair_vectors(
            candidates, left, _get_search_targets(left, right, also_here), *sizes
        )

        @allows_overflow
        def compute_distances(
            left_vectors: pa.Array, right_vectors: pa.Array
        ) -> pa.Array:
            differences = to_matrix(left_vectors, dimension) - to_matrix(
                right_vectors, dimension
            )
            return pa.array(np.sqrt(np.square(differences).sum(axis=1)))

        # Spark would inline a deterministic UDF into the filter and evaluate it twice.
        distance_udf = arrow_udf(compute_distances, "double").asNondeterministic()
        distance = distance_udf("left_vector", "right_vector")
        pairs = joined.select("left_id", "right_id", distance.alias("distance"))
        return (
            pairs
            if math.isinf(params.radius)
            else pairs.filter(pairs.distance < params.radius)
        )

    def join(self, other: VectorIndex, radius: float) -> DataFrame:
        """Return all candidate pairs within ``radius`` between this index and ``other``."""
        pairs = self.search(other, NeighborSearch(radius))
        return _expand_right_duplicates(self._with_left_copies(pairs), other.rows)

    def near_pairs(self, radius: float) -> DataFrame:
        """Return all candidate pairs within ``radius`` in this index, with the smaller id first."""
        duplicated_ids = self.rows.filter("id != first").select("first").distinct()
        pairs = self.search(None, NeighborSearch(radius, earlier_only=True)).union(
            build_self_pairs(duplicated_ids)
        )
        pairs = pairs.withColumn("are_copies", col("left_id") == col("right_id"))
        id_cols = ("left_id", "right_id")
        return (
            _expand_right_duplicates(self._with_left_copies(pairs), self.rows)
            .filter("left_id < right_id OR NOT are_copies")
            .select(least(*id_cols), greatest(*id_cols), "distance")
            .toDF(*id_cols, "distance")
        )

    def nearest_in(
        self, other: VectorIndex, k: int, radius: float = math.inf
    ) -> DataFrame:
        """Return the ``k`` nearest candidates in ``other`` for each vector in this index."""
        return self._ranked(self.search(other, NeighborSearch(radius, k)), other, k)

    def neighbor_graph(self, k: int, radius: float) -> DataFrame:
        """Return each vector's ``k`` nearest candidates within ``radius``, excluding itself."""
        pairs = self.search(None, NeighborSearch(radius, k + 1))
        pairs = pairs.union(build_self_pairs(self.distinct().select("id")))
        ranked_after_self = expr("int(distance > 0 OR left_id < right_id)")
        return (
            self._ranked(pairs, self, k + 1)
            .withColumn("neighbor_no", col("neighbor_no") - ranked_after_self)
            .filter((col("left_id") != col("right_id")) & (col("neighbor_no") <= k))
        )

    def _ranked(self, pairs: DataFrame, other: VectorIndex, k: int) -> DataFrame:
        """Rank neighbours; only the ``k`` smallest ids per right-side duplicate group qualify."""
        eligible = top_k_per_group(
            other.rows.select("first", "id"), ["first"], ["id"], k
        )
        expanded = pairs.join(eligible.toDF("right_id", "id"), "right_id")
        candidates = expanded.select("left_id", col("id").alias("right_id"), "distance")
        nearest = top_k_per_group(
            candidates, ["left_id"], NEAREST_FIRST_ORDER, k, "neighbor_no"
        )
        return self._with_left_copies(nearest)

    def _with_left_copies(self, pairs: DataFrame) -> DataFrame:
        id_mapping = self.rows.select(col("first").alias("left_id"), "id")
        expanded = lookup_join(id_mapping, materialize(pairs), ["left_id"])
        return expanded.withColumn("left_id", col("id")).select(pairs.columns)


def build_self_pairs(ids: DataFrame) -> DataFrame:
    """Pair each id in a single-column DataFrame with itself at distance 0."""
    return ids.toDF("id").selectExpr(
        "id AS left_id", "id AS right_id", "0D AS distance"
    )


def _expand_right_duplicates(pairs: DataFrame, index_rows: DataFrame) -> DataFrame:
    id_mapping = index_rows.select(col("first").alias("right_id"), "id")
    expanded = lookup_join(
        pairs, id_mapping, ["right_id"], usage=id_mapping.select("right_id", lit(1))
    )
    return expanded.withColumn("right_id", col("id")).select(pairs.columns)


def _get_search_targets(
    left: DataFrame, right: DataFrame | None, include_left: bool
) -> DataFrame:
    """Return all rows that can appear on the right side of a pair."""
    if right is None:
        return left
    return right.unionByName(left) if include_left else right


def find_candidate_pairs(
    left: DataFrame,
    right: DataFrame | None,
    params: NeighborSearch,
    census: BucketStats | None = None,
    include_left: bool = False,
) -> DataFrame:
    """Return materialized, distinct ``left_id``/``right_id`` pairs that include every match.

    The inputs have ``id``, ``vector``, ``buckets``, ``sketch`` and ``length`` columns. If ``right``
    is None, ``left`` is searched against itself, excluding self-pairs. The last two arguments are
    passed to ``assign_cells``.
    """
    if not params.radius > 0:
        raise ValueError("The radius must be positive")
    with ScratchSpace() as scratch:
        entries = assign_cells(
            left, right, params.radius, scratch, census, include_left
        )
        if (
            right is not None
            and not include_left
            and _needs_few_sketches(left, right, params)
        ):
            candidates = _shortlist_by_ids_first(entries, left, right, params, scratch)
        else:
            candidates = compare_cells(
                entries, partial(shortlist, params), SHORTLIST_SCHEMA
            )
        is_valid_pair = lit(right is not None) | ~col("left_id").eqNullSafe(
            col("right_id")
        )
        candidates = materialize(candidates.filter(is_valid_pair).distinct())
    pairs = candidates.filter("cell IS NULL").select("left_id", "right_id")
    unresolved = candidates.filter("cell IS NOT NULL")
    if not unresolved.count():
        return pairs

    def join_full_vectors(id_col: str, vectors: DataFrame) -> DataFrame:
        side_flags = {
            "is_left": lit(id_col == "left_id"),
            "is_right": lit(id_col == "right_id"),
        }
        rows = unresolved.select(col(id_col).alias("id"), "cell", "previous", "key")
        return rows.join(vectors.select("id", "vector"), "id").withColumns(side_flags)

    right = _get_search_targets(left, right, include_left)
    entries = join_full_vectors("left_id", left).union(
        join_full_vectors("right_id", right)
    )
    resolved = compare_cells(entries, partial(close_pairs, params), PAIR_SCHEMA).filter(
        is_valid_pair
    )
    return materialize(pairs.union(resolved.drop("distance")).distinct())


def _needs_few_sketches(
    left: DataFrame, right: DataFrame, params: NeighborSearch
) -> bool:
    if params.k is None or not math.isinf(params.radius):
        return False
    # A large table is prefiltered to the small table's buckets, so deferring sketches saves little.
    if estimate_size_bytes(right) > BROADCAST_BYTES and fits_broadcast(left):
        return False
    return estimate_fraction_over_k(left, right, params.k) <= MAX_CONTESTED_SHARE


def _shortlist_by_ids_first(
    entries: DataFrame,
    left: DataFrame,
    right: DataFrame,
    params: NeighborSearch,
    scratch: ScratchSpace,
) -> DataFrame:
    """Run ``shortlist``, shuffling sketches only for tiles and buckets over ``k`` candidates."""
    id_entries = entries.filter("NOT is_tiled").drop("sketch")
    # Fix the partition count so Spark cannot coalesce these narrow rows into fewer, larger sorts.
    id_entries = id_entries.repartition(get_shuffle_partitions(id_entries), "cell")
    first_pass = scratch.store(
        compare_cells(id_entries, partial(uncontested_pairs, params), SHORTLIST_SCHEMA)
    )
    unresolved = first_pass.filter("cell IS NOT NULL").selectExpr(
        "coalesce(left_id, right_id) AS id",
        "left_id IS NOT NULL AS is_left",
        "right_id IS NOT NULL AS is_right",
        "cell",
        "key",
    )
    with_sketches = join_quantized_vectors(
        scratch.store(unresolved.distinct()), left, right
    )
    with_sketches = with_sketches.unionByName(
        entries.filter("is_tiled").drop("is_tiled")
    )
    second_pass = compare_cells(
        with_sketches, partial(shortlist, params), SHORTLIST_SCHEMA
    )
    return first_pass.filter("cell IS NULL").union(second_pass)


def join_pair_vectors(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    left_bytes: int | None = None,
    right_bytes: int | None = None,
) -> DataFrame:
    """Append ``left_vector`` and ``right_vector`` to materialized id pairs; null if unmatched.

    Passing a table's in-memory size skips the scan that measures it. A table used on both sides
    is measured once and salted identically, so that the two joins reuse its scan and shuffle.
    """
    joined, shared_key_counts = pairs, None
    if left is right:
        shared_key_counts = KeyFrequencies(
            pairs.select(explode(array("left_id", "right_id")), lit(1))
        )
        if left_bytes is None:
            left_bytes = right_bytes = measure_size_if_small(
                left.select("id", "vector")
            )
    for side, df, size_bytes in (
        ("left", left, left_bytes),
        ("right", right, right_bytes),
    ):
        ids = pairs.select(f"{side}_id")
        vectors = prefilter_by_keys(
            df.select("id", "vector").toDF(*ids.columns, f"{side}_vector"), ids
        )
        key_counts = shared_key_counts or ids.withColumn("n", lit(1))
        joined = lookup_join(
            joined, vectors, ids.columns, "left", key_counts, size_bytes
        )
    return joined
