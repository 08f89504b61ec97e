"""Exact holdout splits and equal-sized folds, without sorting or shuffling the rows.

Both split a DataFrame at given ranks of a unique integer key. The boundary keys at those ranks are
found with a few histogram passes over the key column, and rows are then assigned to a split by
comparing their key with the boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, when, xxhash64
from pyspark.sql.types import IntegralType

from tallyplane.operators.joins import estimate_size_bytes
from tallyplane.workspace import materialize

TRAIN_FRACTION = Fraction(7, 10)
NUM_FOLDS = 5
# Each histogram has about 2 ** 14 bins, so five passes are enough to resolve a 64-bit key.
_HISTOGRAM_BITS = 14
# Above this size the keys are materialized first, so that each pass avoids refiltering wide rows.
_STORED_KEY_BYTES = 256 << 20


class _RankSearch(NamedTuple):
    """Search state: the target key has 0-based ``rank`` among the keys in ``[low, high]``."""

    low: int
    high: int
    rank: int


def holdout_split(
    rows: DataFrame, order_col: str, train_fraction: Fraction | float = TRAIN_FRACTION
) -> DataFrame:
    """Append ``subset``: ``train`` for the first ``floor(fraction * n)`` rows, else ``test``.

    ``order_col`` must contain unique integers. A float fraction is parsed from its decimal string.
    """
    fraction = Fraction(str(train_fraction))
    if not 0 <= fraction <= 1:
        raise ValueError("train_fraction must lie between 0 and 1")
    split_index = _assign_split_by_rank(
        rows, _integer_key(rows, order_col), lambda n: [int(fraction * n)]
    )
    return rows.withColumn("subset", when(split_index == 0, "train").otherwise("test"))


def assign_folds(
    rows: DataFrame, id_col: str, folds: int = NUM_FOLDS, seed: int = 0
) -> DataFrame:
    """Append a 0-based ``fold``, assigned by a seeded permutation of the ids.

    Fold sizes differ by at most one, with the larger folds first. ``id_col`` must contain unique
    integers. The result depends only on the ids and the seed.
    """
    if folds < 2:
        raise ValueError("There must be at least two folds")

    def get_fold_boundaries(n: int) -> list[int]:
        fold_size, remainder = divmod(n, folds)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, folds)]

    # For a fixed seed this hash permutes the 64-bit integers, so unique ids stay unique.
    hashed_id = xxhash64(lit(seed), _integer_key(rows, id_col))
    return rows.withColumn(
        "fold", _assign_split_by_rank(rows, hashed_id, get_fold_boundaries)
    )


def _integer_key(rows: DataFrame, name: str) -> Column:
    data_type = rows.schema[name].dataType
    if not isinstance(data_type, IntegralType):
        raise TypeError(
            f"Column {name} must hold integers, not {data_type.simpleString()}"
        )
    return col(name).cast("bigint")


def _assign_split_by_rank(
    rows: DataFrame, key: Column, get_boundaries: Callable[[int], Sequence[int]]
) -> Column:
    """Return a column with each row's 0-based split index.

    For ``n`` rows, ``get_boundaries(n)`` returns the starting rank of each split after the first.
    """
    keys = rows.select(key.alias("key"))
    if estimate_size_bytes(keys) > _STORED_KEY_BYTES:
        keys = materialize(keys)
    full_range = (-(2**63), 2**63 - 1)
    histograms = _compute_histograms(keys, [full_range])
    n = int(histograms[full_range][:, 0].sum())
    searches = [
        _RankSearch(*full_range, rank) for rank in get_boundaries(n) if rank < n
    ]
    while True:
        searches = [
            _narrow_search(s, histograms[s.low, s.high]) if s.low < s.high else s
            for s in searches
        ]
        unresolved_ranges = sorted(
            {(s.low, s.high) for s in searches if s.low < s.high}
        )
        if not unresolved_ranges:
            return sum(((key >= s.low).cast("int") for s in searches), lit(0))
        histograms = _compute_histograms(keys, unresolved_ranges)


def _compute_histograms(
    keys: DataFrame, ranges: Sequence[tuple[int, int]]
) -> dict[tuple[int, int], np.ndarray]:
    """Return the non-empty bins of each disjoint key range, in order, as (count, min, max)."""
    in_range = [col("key").between(low, high) for low, high in ranges]
    shifts = [
        max((high - low).bit_length() - _HISTOGRAM_BITS, 0) for low, high in ranges
    ]
    range_id = coalesce(*[when(cond, i) for i, cond in enumerate(in_range)])
    bin_id = coalesce(
        *[when(cond, shiftright("key", s)) for cond, s in zip(in_range, shifts)]
    )
    table = (
        keys.filter(reduce(or_, in_range))
        .groupBy(range_id.alias("range_no"), bin_id.alias("cell"))
        .agg(
            F.count("*").alias("count"),
            F.min("key").alias("min"),
            F.max("key").alias("max"),
        )
        .toArrow()
        .sort_by("min")
    )
    bins = np.column_stack([table[name].to_numpy() for name in ("count", "min", "max")])
    range_ids = table["range_no"].to_numpy()
    return {bounds: bins[range_ids == i] for i, bounds in enumerate(ranges)}


def _narrow_search(search: _RankSearch, bins: np.ndarray) -> _RankSearch:
    """Narrow a search to the bin containing its rank, or to the key if it is the bin's min/max."""
    cumulative_counts = np.cumsum(bins[:, 0])
    index = int(np.searchsorted(cumulative_counts, search.rank, side="right"))
    count, low, high = bins[index].tolist()
    rank = search.rank - (int(cumulative_counts[index]) - count)
    if rank == 0:
        return _RankSearch(low, low, 0)
    if rank == count - 1:
        return _RankSearch(high, high, 0)
    return _RankSearch(low, high, rank)
