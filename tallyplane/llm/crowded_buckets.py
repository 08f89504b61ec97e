"""Candidate pair generation for skewed signature buckets, without materializing all pairs.

Members are rows of ``bucket`` and ``id``. Pairs are rows of ``id`` and ``other``, with id < other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyplane.llm.batches import lengths_to_positions, run_lengths
from tallyplane.llm.partenum import PartEnum
from tallyplane.llm.shingles import fold_bitmaps
from tallyplane.operators.joins import lookup_join
from tallyplane.workspace import ScratchSpace

TILE_ROWS = 1024


def generate_pivot_pairs(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair each member with its bucket's pivot, which connects a cluster of near duplicates."""
    pivots = members.groupBy("bucket").agg(min_by("id", xxhash64("id")).alias("pivot"))
    paired = lookup_join(members, scratch.store(pivots), ["bucket"]).filter(
        "id != pivot"
    )
    return paired.select(
        least("id", "pivot").alias("id"), greatest("id", "pivot").alias("other")
    )


def find_unresolved_members(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the members whose bucket spans more than one value of their ``component`` column.

    A near-duplicate cluster fills hundreds of buckets with almost the same members, so buckets that
    share their largest component are merged into one bucket keyed by that component's id.
    """
    component_counts = members.groupBy("bucket", "component").count()
    largest_component = F.max(struct("count", xxhash64("component"), "component"))[
        "component"
    ]
    buckets = component_counts.groupBy("bucket").agg(
        largest_component.alias("largest"), count("*").alias("n_parts")
    )
    unresolved = lookup_join(
        members, scratch.store(buckets.filter("n_parts > 1")), ["bucket"]
    )
    return scratch.store(
        unresolved.select(col("largest").alias("bucket"), "id", "component").distinct()
    )


def generate_filtered_pairs(
    unresolved: DataFrame,
    sets: DataFrame,
    scheme: PartEnum,
    max_candidates: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Generate cross-component candidate pairs that pass the bitmap filter.

    ``unresolved`` comes from ``find_unresolved_members``, and ``sets`` has the ``size`` and
    ``bitmap`` of each id. Buckets are split into tiles of bounded size. Within a tile, each probe
    keeps its ``max_candidates`` closest matches; ``more`` marks truncated results. A bucket's
    largest component is not compared with itself.
    """
    is_probe = col("component") != col("bucket")
    counts = unresolved.groupBy("bucket").agg(
        count("*").alias("n_members"), count_if(is_probe).alias("n_probes")
    )
    member_sets = lookup_join(sets.select("id", "size", "bitmap"), unresolved, ["id"])
    members = lookup_join(
        member_sets, scratch.store(counts), ["bucket"], usage=counts.drop("n_probes")
    )

    def n_slices(count_col: str) -> Column:
        return ceil(col(count_col) / TILE_ROWS)

    def assign_slice(count_col: str) -> Column:
        return pmod(xxhash64("id"), n_slices(count_col))

    def explode_slices(count_col: str) -> Column:
        return explode(sequence(lit(0), n_slices(count_col) - 1))

    member_cols = ["bucket", "id", "component", "size", "bitmap"]
    probes = members.filter(is_probe).select(
        *member_cols, lit(True), assign_slice("n_probes"), explode_slices("n_members")
    )
    targets = members.select(
        *member_cols, lit(False), explode_slices("n_probes"), assign_slice("n_members")
    )
    tiles = probes.union(targets).toDF(
        *member_cols, "is_probe", "probe_slice", "target_slice"
    )

    def filter_tile(tile: pa.Table) -> pa.Table:
        return _filter_tile_pairs(tile, scheme, max_candidates)

    groups = tiles.groupBy("bucket", "probe_slice", "target_slice")
    return groups.applyInArrow(filter_tile, "id long, other long, more boolean")


def _filter_tile_pairs(
    tile: pa.Table, scheme: PartEnum, max_candidates: float
) -> pa.Table:
    ids, components, sizes, is_probe = (
        tile[name].to_numpy() for name in ("id", "component", "size", "is_probe")
    )
    probes = np.flatnonzero(is_probe)[:, None]
    targets = np.flatnonzero(~is_probe)
    hamming_distances = np.zeros((len(probes), len(targets)), np.uint16)
    for word in fold_bitmaps(tile["bitmap"].to_pylist()).T:
        hamming_distances += np.bitwise_count(word[probes] ^ word[targets])
    lower_bounds = np.maximum(hamming_distances, np.abs(sizes[probes] - sizes[targets]))
    is_candidate = lower_bounds <= scheme.max_difference(sizes[probes], sizes[targets])
    rows, columns = np.nonzero(
        is_candidate & (components[probes] != components[targets])
    )

    closest = np.lexsort((lower_bounds[rows, columns], rows))[
        lengths_to_positions(run_lengths(rows)) < max_candidates
    ]
    pairs = np.sort(
        [ids[probes[rows[closest], 0]], ids[targets[columns[closest]]]], axis=0
    )
    return pa.table(
        [*pairs, np.full(len(closest), len(closest) < len(rows))],
        ["id", "other", "more"],
    )
