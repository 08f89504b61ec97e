"""Partitions vectors into bounded-size blocks, co-locating those that share an LSH bucket.

Vector searches compare whole blocks with a matrix product instead of joining candidate pairs row
by row. This module only builds the blocks, using one of two strategies:

* If one table is known to have at most ``BROADCAST_ROWS`` rows, it is broadcast to every task as a
  single block, and the other table is neither shuffled nor copied.
* Otherwise each vector is exploded into one narrow row (*entry*) per band. Buckets are subdivided
  into ranges of vector norm (*shells*), since the hashes ignore magnitude, and hash-partitioned
  into groups (*cells*) of a few thousand entries. Skewed cells are further split into a grid of
  *tiles*. Even a bucket with a third of all rows therefore becomes many groups of bounded size,
  and no rows are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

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
    expr,
    floor,
    get,
    greatest,
    lit,
    nvl,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    when,
    xxhash64,
)

from tallyplane.functions.hyperplanes import Hyperplanes
from tallyplane.functions.matrices import to_matrix
from tallyplane.functions.sketches import dequantize_vectors
from tallyplane.operators.joins import (
    apply_bloom_filter,
    estimate_size_bytes,
    lookup_join,
    prefilter_by_keys,
)
from tallyplane.workspace import ScratchSpace

BROADCAST_ROWS = 2048
CELL_ROWS = 2048
BLOCK_ROWS = 16_384
# Column indices into a block's buckets within a cell: the previous band and the current band.
PREVIOUS, OWN = 0, 1
# Sentinel for the previous bucket of the first band.
NO_BUCKET = -1

_RADII_PER_SHELL = 8
# Bucket sizes are aggregated into hash slots, one per this many input bytes, to limit the shuffle.
_BYTES_PER_SLOT = 4096
_MAX_SLOTS = 1 << 40


@dataclass(frozen=True, eq=False)
class VectorBlock:
    """A batch of vectors with ids and buckets. ``errors`` bounds each one's quantization error."""

    ids: np.ndarray
    vectors: np.ndarray
    buckets: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, planes: Hyperplanes) -> VectorBlock:
        """Build a block from ``id`` and ``vector`` columns, computing ``buckets`` if missing."""
        vectors = to_matrix(rows["vector"], planes.dimension)
        if "buckets" in rows.schema.names:
            buckets = to_matrix(rows["buckets"], planes.n_bands)
        else:
            buckets = planes.bucket_matrix(vectors)
        return cls(rows["id"].to_numpy(), vectors, buckets, np.zeros(len(vectors)))

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows) -> VectorBlock:
        return VectorBlock(
            self.ids[rows], self.vectors[rows], self.buckets[rows], self.errors[rows]
        )


# Takes a left block, a right block and their cell id. Within a cell, both are sorted by bucket and
# id. The cell id is None if one block is a broadcast table; both then have buckets for all bands.
BlockComparator = Callable[
    [VectorBlock, VectorBlock, int | None], Iterable[pa.RecordBatch]
]


class BroadcastVectors(NamedTuple):
    """A table small enough to broadcast to every task, and which side of the join it is on."""

    block: VectorBlock
    planes: Hyperplanes
    is_left: bool

    @classmethod
    def of(
        cls, vectors_df: DataFrame, planes: Hyperplanes, is_left: bool
    ) -> BroadcastVectors | None:
        """Collect the table, or return None if it has more than ``BROADCAST_ROWS`` rows."""
        rows = vectors_df.limit(BROADCAST_ROWS + 1).toArrow()
        return (
            cls(VectorBlock.of(rows, planes), planes, is_left)
            if len(rows) <= BROADCAST_ROWS
            else None
        )

    def compare_with(
        self, other_df: DataFrame, comparator: BlockComparator, schema: str
    ) -> DataFrame:
        """Run ``comparator`` on the broadcast block and each batch of ``other_df``."""
        block, planes, is_left = self

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                other = VectorBlock.of(batch, planes)
                yield from (
                    comparator(block, other, None)
                    if is_left
                    else comparator(other, block, None)
                )

        return other_df.mapInArrow(compare_batches, schema)


def try_broadcast_compare(
    left: DataFrame,
    right: DataFrame,
    planes: Hyperplanes,
    comparator: BlockComparator,
    schema: str,
) -> DataFrame | None:
    """Compare two tables of ``id`` and ``vector`` without a shuffle by broadcasting the smaller.

    Returns None if the smaller table is too large to broadcast.
    """
    small_is_left = estimate_size_bytes(left) <= estimate_size_bytes(right)
    small_df, large_df = (left, right) if small_is_left else (right, left)
    broadcast = BroadcastVectors.of(small_df, planes, small_is_left)
    return (
        None
        if broadcast is None
        else broadcast.compare_with(large_df, comparator, schema)
    )


class BucketStats(NamedTuple):
    """Statistics for planning cells: a table's row count and an upper bound on its bucket size."""

    n_rows: int
    bucket_bound: int

    @classmethod
    def of(cls, vectors_df: DataFrame) -> BucketStats:
        """Compute the statistics in a single scan of the ``buckets`` column."""
        n_slots = min(
            estimate_size_bytes(vectors_df) // _BYTES_PER_SLOT + 1, _MAX_SLOTS
        )
        slot_counts = (
            vectors_df.select(posexplode("buckets").alias("band", "bucket"))
            .groupBy(pmod(xxhash64("band", "bucket"), n_slots))
            .agg(count_if(col("band") == 0).alias("n_rows"), count("*").alias("load"))
        )
        n_rows, bucket_bound = slot_counts.agg(F.sum("n_rows"), F.max("load")).first()
        return cls(n_rows or 0, bucket_bound or 0)

    def plus(self, other: BucketStats) -> BucketStats:
        """Return the combined statistics of both tables."""
        return BucketStats(
            self.n_rows + other.n_rows, self.bucket_bound + other.bucket_bound
        )

    def may_crowd_a_cell(self) -> bool:
        """Return whether a few of the largest buckets could exceed ``BLOCK_ROWS`` in one cell."""
        return min(self.n_rows, 4 * self.bucket_bound) > BLOCK_ROWS


def assign_cells(
    left: DataFrame,
    right: DataFrame | None,
    radius: float,
    scratch: ScratchSpace,
    census: BucketStats | None = None,
    include_left_pairs: bool = False,
) -> DataFrame:
    """Explode the inputs into entries and assign each a ``cell``. Omit ``right`` for a self-join.

    The inputs must have ``id``, ``buckets``, ``length``, and either ``sketch`` (the quantized
    vector) or ``vector``, which is copied to the entries. Vectors farther apart than ``radius``
    are not guaranteed to share a cell. Pass the combined statistics of both inputs as ``census``
    to avoid recomputing them. With ``include_left_pairs``, left entries are compared with each
    other as well as with the right ones. Entries from split cells have ``is_tiled`` set.
    """
    if census is None:
        census = (
            BucketStats.of(left)
            if right is None
            else BucketStats.of(left).plus(BucketStats.of(right))
        )
    entries = _explode_entries(
        left, radius, is_left=True, is_right=right is None or include_left_pairs
    )
    if right is not None:
        right_entries = _explode_entries(right, radius, is_left=False, is_right=True)
        entries = entries.union(
            prefilter_by_keys(right_entries, entries.filter("is_left").select("key"))
        )
    n_cells = (census.n_rows // CELL_ROWS + 1) * col("n_bands").cast("long")
    entries = entries.withColumn("cell", pmod(xxhash64("key"), n_cells)).drop("n_bands")
    if (
        not census.may_crowd_a_cell()
        or (skewed_cells := scratch.store(_find_skewed_cells(entries))).isEmpty()
    ):
        return entries.withColumn("is_tiled", lit(False))
    return _split_skewed_cells(entries, skewed_cells)


def compare_cells(
    entries: DataFrame, comparator: BlockComparator, schema: str
) -> DataFrame:
    """Run ``comparator`` on the left and right entries of each cell."""

    def compare_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from comparator(*_unpack_cell(pa.concat_batches(batches)))

    return entries.drop("is_tiled").groupBy("cell").applyInArrow(compare_cell, schema)


def estimate_fraction_over_k(left: DataFrame, right: DataFrame, k: int) -> float:
    """Estimate the fraction of rows in buckets with a left vector and over ``k`` right vectors.

    Only the first band is sampled. Buckets that are certain to be split into tiles are excluded.
    """
    bucket_counts = (
        _union_sides(left, right, "buckets")
        .groupBy(get("buckets", 0))
        .agg(
            expr("count_if(NOT is_right) AS n_left"),
            expr("count_if(is_right) AS n_right"),
        )
        .filter(greatest("n_left", "n_right") <= BLOCK_ROWS)
    )
    bucket_size = col("n_left") + col("n_right")
    size_if_over_k = when((col("n_left") > 0) & (col("n_right") > k), bucket_size)
    return (
        bucket_counts.agg(F.sum(size_if_over_k) / F.sum(bucket_size)).first()[0] or 0.0
    )


def join_quantized_vectors(
    entries: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Join ``sketch`` and ``previous`` onto a small set of distinct entries.

    The entries must come from a search without a radius, which only uses shell 0. If an id is
    duplicated, each of its vectors is matched to its own entries.
    """
    join_keys = ["id", "is_right"]
    quantized_df = _union_sides(left, right, "id", "buckets", "sketch")
    filtered_df = apply_bloom_filter(quantized_df, entries.select(join_keys))
    # Force a sort-merge join: entries are far smaller on disk than in memory, so Spark must not
    # broadcast them based on their file size.
    return (
        entries.join(filtered_df.hint("merge"), join_keys)
        .select("*", posexplode("buckets").alias("band", "bucket"))
        .filter(col("key") == _key(shell=lit(0).cast("long")))
        .select(*entries.columns, "sketch", _previous_bucket())
    )


def _union_sides(left: DataFrame, right: DataFrame, *columns: str) -> DataFrame:
    tagged_left = left.select(*columns, lit(False).alias("is_right"))
    return tagged_left.union(right.select(*columns, lit(True)))


def _key(shell: Column) -> Column:
    """Build the bucket key from the band, shell and bucket.

    Keys in the same band and shell differ only in the bucket bits, so shuffle data compresses well.
    """
    return xxhash64("band", shell).bitwiseXOR(col("bucket"))


def _previous_bucket() -> Column:
    return nvl(get("buckets", col("band") - 1), lit(NO_BUCKET)).alias("previous")


def _explode_entries(
    vectors_df: DataFrame, radius: float, is_left: bool, is_right: bool
) -> DataFrame:
    """Emit a row per band and shell, replicating right vectors to any shell within ``radius``."""
    # Express the norm in shell widths, offset so that unit vectors fall in the middle of a shell.
    scaled_norm = (col("length") - 1) / (_RADII_PER_SHELL * radius) + 0.5
    primary_shell = floor(scaled_norm)
    margin = 1.01 / _RADII_PER_SHELL if is_right else 0
    shells = sequence(floor(scaled_norm - margin), floor(scaled_norm + margin))
    return (
        vectors_df.withColumn("shell", explode(shells))
        .select("*", posexplode_outer("buckets").alias("band", "bucket"))
        .select(
            "id",
            "sketch" if "sketch" in vectors_df.columns else "vector",
            _key(col("shell")).alias("key"),
            _previous_bucket(),
            (lit(is_left) & (col("shell") == primary_shell)).alias("is_left"),
            lit(is_right).alias("is_right"),
            size("buckets").alias("n_bands"),
        )
    )


def _find_skewed_cells(entries: DataFrame) -> DataFrame:
    """Return cells exceeding one block, with left (``height``) and right (``width``) block counts."""

    def count_blocks(side_col: str) -> Column:
        return greatest(ceil(count_if(side_col) / BLOCK_ROWS), lit(1))

    grid_sizes = entries.groupBy("cell").agg(
        count_blocks("is_left").alias("height"), count_blocks("is_right").alias("width")
    )
    return grid_sizes.filter("height > 1 OR width > 1")


def _split_skewed_cells(entries: DataFrame, skewed_cells: DataFrame) -> DataFrame:
    """Split each skewed cell into a grid of tiles, each of which becomes a separate cell.

    Left vectors are replicated across one grid row and right vectors across one grid column, so
    every pair is compared in exactly one tile.
    """
    tiles_sql = """
        array_union(
            if(is_left, sequence(grid_row * width, grid_row * width + width - 1), array()),
            if(is_right, sequence(grid_column, height * width - 1, width), array())
        )
    """
    return (
        lookup_join(entries, skewed_cells, ["cell"], "left")
        .fillna(1, ["height", "width"])
        .withColumn("grid_row", pmod(xxhash64("id"), "height"))
        .withColumn("grid_column", pmod(xxhash64("id"), "width"))
        .withColumn("tile", explode(expr(tiles_sql)))
        .withColumn("is_left", expr("is_left AND tile DIV width = grid_row"))
        .withColumn("is_right", expr("is_right AND tile % width = grid_column"))
        .withColumn("cell", expr("if(tile = 0, cell, xxhash64(cell, tile))"))
        .select(*entries.columns, expr("height * width > 1 AS is_tiled"))
    )


def _unpack_cell(cell: pa.RecordBatch) -> tuple[VectorBlock, VectorBlock, int]:
    if "sketch" in cell.schema.names:
        vectors, errors = dequantize_vectors(cell["sketch"])
    elif "vector" in cell.schema.names:
        vectors = to_matrix(cell["vector"], len(cell["vector"][0]))
        errors = np.zeros(len(cell))
    else:
        vectors = np.empty((len(cell), 0))
        errors = np.full(len(cell), np.inf)
    ids = cell["id"].to_numpy()
    buckets = np.column_stack([cell["previous"], cell["key"]])
    block = VectorBlock(ids, vectors, buckets, errors)
    order = np.lexsort((ids, buckets[:, OWN]))
    left, right = (
        order[np.array(cell[side_col])[order]] for side_col in ("is_left", "is_right")
    )
    return block[left], block[right], cell["cell"][0].as_py()
