"""Block comparators that vector searches run on each pair of blocks.

A single-precision matrix product gives a lower bound on every distance and prunes nearly all pairs.
The bounds account for floating-point and quantization error, so pruning never changes a result.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyplane.functions.matrices import allows_overflow
from tallyplane.operators.blocks import NO_BUCKET, OWN, PREVIOUS, VectorBlock

PAIR_SCHEMA = "left_id bigint, right_id bigint, distance double"
SHORTLIST_COLUMNS = ["left_id", "right_id", "cell", "previous", "key"]
SHORTLIST_SCHEMA = ", ".join(f"{name} bigint" for name in SHORTLIST_COLUMNS)
# A vector is unresolved if quantized pruning leaves it more than about this many candidates in a cell.
SHORTLIST_PARTNERS = 128

_CHUNK_ROWS = 128
_CHUNK_VALUES = 1 << 20
_LARGE_PART_PAIRS = 1 << 22
_FLOAT_EPS = float(np.finfo(np.float32).eps)
_FLOAT_TINY = float(np.finfo(np.float32).tiny)
_FLOAT_MAX = float(np.finfo(np.float32).max)

# A slice of left rows, a slice of right rows, and a mask of the pairs that remain after pruning.
_Chunk = tuple[slice, slice, np.ndarray]


class NeighborSearch(NamedTuple):
    """Criteria for matching a left vector with its candidates.

    Matches must be strictly within ``radius``. If ``k`` is set, only the ``k`` nearest are kept,
    with ties broken by smaller id. ``earlier_only`` requires ``right_id < left_id``.
    """

    radius: float = math.inf
    k: int | None = None
    earlier_only: bool = False


def close_pairs(
    search: NeighborSearch, left: VectorBlock, right: VectorBlock, cell: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield matching pairs between blocks of full-precision vectors, in ``PAIR_SCHEMA``."""
    for comparison in _plan_block_comparisons(search, left, right, cell):
        yield from map(comparison.measure, _batch_pair_indices(comparison.screen()))


def shortlist(
    search: NeighborSearch, left: VectorBlock, right: VectorBlock, cell: int
) -> Iterator[pa.RecordBatch]:
    """Yield pairs that may match based on their quantized vectors, in ``SHORTLIST_SCHEMA``.

    In a cluster tighter than the quantization error, every pair would qualify. Those vectors are
    instead emitted as unresolved rows, with their cell, their buckets and a null id for the other
    side, to be compared again at full precision.
    """
    max_candidates = SHORTLIST_PARTNERS * (1 + (search.k or 0) / 4)
    for comparison in _plan_block_comparisons(search, left, right, cell):
        unresolved_left, unresolved_right = (
            np.zeros(len(b), bool) for b in (comparison.left, comparison.right)
        )
        for pairs in _batch_pair_indices(
            comparison.screen_up_to(max_candidates, unresolved_left, unresolved_right)
        ):
            matches = comparison.measure(pairs)
            yield _build_shortlist_batch(
                len(matches), left_id=matches["left_id"], right_id=matches["right_id"]
            )
        yield from _emit_unresolved_rows(
            comparison.left[unresolved_left], comparison.right[unresolved_right], cell
        )


def uncontested_pairs(
    search: NeighborSearch, left: VectorBlock, right: VectorBlock, cell: int
) -> Iterator[pa.RecordBatch]:
    """Yield all pairs from buckets with at most ``k`` right vectors, in ``SHORTLIST_SCHEMA``.

    Only ids and buckets are needed. Vectors in larger buckets are emitted as unresolved rows.
    """
    left_keys = left.buckets[:, OWN]
    right_keys = right.buckets[:, OWN]
    bucket_starts = right_keys.searchsorted(left_keys)
    bucket_sizes = right_keys.searchsorted(left_keys, "right") - bucket_starts
    exceeds_k = bucket_sizes > search.k
    rows = np.repeat(np.arange(len(left)), np.where(exceeds_k, 0, bucket_sizes))
    columns = bucket_starts[rows] + np.arange(len(rows)) - rows.searchsorted(rows)
    is_candidate = _BlockComparison(search, left, right, in_cell=True).meets(
        rows, columns
    )
    rows = rows[is_candidate]
    columns = columns[is_candidate]
    pairs = _build_shortlist_batch(
        len(rows), left_id=left.ids[rows], right_id=right.ids[columns]
    )
    unresolved = _emit_unresolved_rows(
        left[exceeds_k], right[np.isin(right_keys, left_keys[exceeds_k])], cell
    )
    yield pa.concat_batches([pairs, *unresolved])


def _emit_unresolved_rows(
    left: VectorBlock, right: VectorBlock, cell: int
) -> Iterator[pa.RecordBatch]:
    for id_col, block in (("left_id", left), ("right_id", right)):
        previous, key = block.buckets.T
        bucket_cols = {
            "cell": np.full(len(block), cell),
            "previous": previous,
            "key": key,
        }
        yield _build_shortlist_batch(len(block), **{id_col: block.ids}, **bucket_cols)


def _build_shortlist_batch(count: int, **columns) -> pa.RecordBatch:
    nulls = pa.nulls(count, pa.int64())
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in SHORTLIST_COLUMNS}
    )


def _plan_block_comparisons(
    search: NeighborSearch, left: VectorBlock, right: VectorBlock, cell: int | None
) -> list[_BlockComparison]:
    """Plan the comparisons for two blocks, skipping a large subset covered by the previous band.

    A tight cluster falls into a single bucket in every band and would otherwise be scanned in each.
    """
    block_pairs = [(left, right)]
    if cell is not None and len(left) * len(right) > _LARGE_PART_PAIRS:
        majority_bucket = np.sort(left.buckets[:, PREVIOUS])[len(left) // 2]
        left_mask, right_mask = (
            block.buckets[:, PREVIOUS] == majority_bucket for block in (left, right)
        )
        if majority_bucket != NO_BUCKET:
            block_pairs = [
                (left[left_mask], right[~right_mask]),
                (left[~left_mask], right),
            ]
    return [
        _BlockComparison(search, *pair, cell is not None)
        for pair in block_pairs
        if all(map(len, pair))
    ]


def _batch_pair_indices(chunks: Iterable[_Chunk]) -> Iterator[np.ndarray]:
    """Convert chunk masks to row index pairs, batched for efficient distance computation."""
    buffer, buffer_size = [], 0
    for rows, columns, mask in chunks:
        i, j = np.divmod(np.flatnonzero(mask), mask.shape[1])
        buffer.append(np.stack([i + rows.start, j + columns.start]))
        buffer_size += 2 * len(i)
        if buffer_size > _CHUNK_VALUES:
            yield np.hstack(buffer)
            buffer, buffer_size = [], 0
    if buffer_size:
        yield np.hstack(buffer)


class _BlockComparison(NamedTuple):
    """A neighbor search between two blocks."""

    search: NeighborSearch
    left: VectorBlock
    right: VectorBlock
    in_cell: bool

    def meets(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Return a mask of which left rows ``i`` and right rows ``j`` are candidate pairs.

        Within a cell, pairs that also shared a bucket in the previous band are skipped because
        that band handles them. This avoids most duplicates.
        """
        left_buckets = self.left.buckets
        right_buckets = self.right.buckets

        def shares_bucket(band: int) -> np.ndarray:
            return left_buckets[i, band] == right_buckets[j, band]

        if self.in_cell:
            mask = shares_bucket(OWN) & (
                ~shares_bucket(PREVIOUS) | (left_buckets[i, PREVIOUS] == NO_BUCKET)
            )
        else:
            mask = reduce(or_, map(shares_bucket, range(left_buckets.shape[1])))
        return (
            mask & (self.right.ids[j] < self.left.ids[i])
            if self.search.earlier_only
            else mask
        )

    def screen(self) -> Iterator[_Chunk]:
        bounds = _DistanceBounds(self.left, self.right)
        k = self.search.k
        for rows, columns in self._chunks():
            lower_bounds = bounds.lower_bounds(rows, columns)
            mask = lower_bounds <= bounds.limits(rows, columns, self.search.radius)
            # The next two filters scan the whole chunk, so only apply them while many pairs remain.
            if k is not None and np.count_nonzero(mask) > 4 * k * len(mask):
                # Any k candidates bound the k-th nearest distance, so a column sample is enough.
                stride = math.isqrt(mask.shape[1] // (64 * k)) + 1
                sample = slice(columns.start, columns.stop, stride)
                max_distance = bounds.kth_upper_bound(
                    rows, sample, self.meets(*np.ogrid[rows, sample]), k
                )
                mask &= lower_bounds <= bounds.limits(rows, columns, max_distance)
            if np.count_nonzero(mask) > mask.size // 8:
                mask &= self.meets(*np.ogrid[rows, columns])
            yield rows, columns, mask

    def screen_up_to(
        self,
        max_candidates: float,
        unresolved_left: np.ndarray,
        unresolved_right: np.ndarray,
    ) -> Iterator[_Chunk]:
        """Like ``screen``, but exclude left rows with more than ``max_candidates`` candidates.

        Those rows and their candidates are flagged in place in ``unresolved_left`` and
        ``unresolved_right``.
        """
        for rows, columns, mask in self.screen():
            over_limit = np.flatnonzero(np.count_nonzero(mask, axis=1) > max_candidates)
            mask[over_limit] &= self.meets(
                rows.start + over_limit[:, np.newaxis], np.r_[columns]
            )
            over_limit = over_limit[
                np.count_nonzero(mask[over_limit], axis=1) > max_candidates
            ]
            unresolved_left[rows.start + over_limit] = True
            unresolved_right[columns] |= mask[over_limit].any(axis=0)
            mask[over_limit] = False
            yield rows, columns, mask

    @allows_overflow
    def measure(self, pairs: np.ndarray) -> pa.RecordBatch:
        """Compute double-precision distances and return the candidate pairs that may still match.

        ``pairs`` must be sorted by left row.
        """
        (radius, k, _), left, right = self.search, self.left, self.right
        rows, columns = pairs = pairs[:, self.meets(*pairs)]
        batches = np.array_split(
            pairs, len(rows) * left.vectors.shape[1] // _CHUNK_VALUES + 1, axis=1
        )
        squared_dists = [
            np.square(left.vectors[i] - right.vectors[j]).sum(axis=1)
            for i, j in batches
        ]
        distances = np.sqrt(np.concatenate(squared_dists))
        errors = left.errors[rows] + right.errors[columns]
        mask = (distances - errors < radius) | math.isinf(radius)
        if k is not None:
            order = np.lexsort((right.ids[columns], distances + errors, rows))
            group_starts = rows.searchsorted(rows)
            kth = order[
                np.minimum(group_starts + k, rows.searchsorted(rows, "right")) - 1
            ]
            may_be_top_k = distances - errors < distances[kth] + errors[kth]
            may_be_top_k[order[np.arange(len(rows)) - group_starts < k]] = True
            mask &= may_be_top_k
        result = {
            "left_id": left.ids[rows],
            "right_id": right.ids[columns],
            "distance": distances,
        }
        return pa.record_batch(result).filter(mask)

    def _chunks(self) -> Iterator[tuple[slice, slice]]:
        """Yield slices of left rows, each with the slice of right rows holding their candidates."""
        left, right = self.left, self.right
        step = _CHUNK_ROWS if self.in_cell else max(_CHUNK_VALUES // len(right), 1)
        for start in range(0, len(left), step):
            stop = min(start + step, len(left))
            right_start = 0
            right_stop = len(right)
            if self.in_cell:
                min_key, max_key = left.buckets[[start, stop - 1], OWN]
                keys = right.buckets[:, OWN]
                right_start = bisect_left(keys, min_key)
                right_stop = bisect_right(keys, max_key)
                if self.search.earlier_only:
                    right_stop = bisect_left(
                        right.ids,
                        left.ids[stop - 1],
                        bisect_left(keys, max_key),
                        right_stop,
                    )
            if right_start < right_stop:
                yield slice(start, stop), slice(right_start, right_stop)


class _DistanceBounds:
    """Bounds on squared distances, from ``|a|^2 + |b|^2 - 2ab`` with a rounding error margin."""

    @allows_overflow
    def __init__(self, left: VectorBlock, right: VectorBlock):
        self._left, self._left_slack = self._factors(left.vectors, 1, length_at=-2)
        self._right, self._right_slack = self._factors(right.vectors, -2, length_at=-1)
        self._left_errors = np.float32(left.errors)
        self._right_errors = np.float32(right.errors)

    @staticmethod
    def _factors(
        vectors: np.ndarray, scale: int, length_at: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Augment the vectors with two columns so that one matrix product sums all three terms."""
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        slack = 2 * (vectors.shape[1] + 4) * (_FLOAT_EPS * squared_norms + _FLOAT_TINY)
        factors = np.ones((len(vectors), vectors.shape[1] + 2), dtype=np.float32)
        np.multiply(vectors, scale, out=factors[:, :-2])
        factors[:, length_at] = squared_norms - slack
        # Vectors that could overflow single precision get bounds that never prune a pair.
        may_overflow = squared_norms > _FLOAT_MAX / 8
        factors[may_overflow, :-2], factors[may_overflow, length_at] = (
            0,
            -_FLOAT_MAX / 4,
        )
        return factors, np.where(may_overflow, np.inf, slack).astype(np.float32)

    def lower_bounds(self, rows: slice, columns: slice) -> np.ndarray:
        return self._left[rows] @ self._right[columns].T

    @allows_overflow
    def limits(
        self, rows: slice, columns: slice, max_distance: float | np.ndarray
    ) -> np.ndarray:
        """Return the largest possible lower bound for a pair at true distance ``max_distance``."""
        padded_distance = (
            np.float32(max_distance * (1 + 16 * _FLOAT_EPS)) + self._left_errors[rows]
        )
        limits = padded_distance[:, np.newaxis] + self._right_errors[columns]
        return np.square(limits, out=limits)

    @allows_overflow
    def kth_upper_bound(
        self, rows: slice, columns: slice, candidate_mask: np.ndarray, k: int
    ) -> np.ndarray:
        """Return an upper bound on the distance from each row to its k-th nearest candidate."""
        slack = 2 * (self._left_slack[rows, np.newaxis] + self._right_slack[columns])
        squared_bounds = np.abs(self.lower_bounds(rows, columns) + slack)
        upper_bounds = np.sqrt(squared_bounds) + self._right_errors[columns]
        kth = np.partition(
            np.where(candidate_mask, upper_bounds, np.inf), k - 1, axis=1
        )[:, k - 1]
        return kth + self._left_errors[rows]
