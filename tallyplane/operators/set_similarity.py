"""Exact nearest-neighbor search over sets of items, by cosine similarity.

Sets that meet the similarity threshold must share several of their rarest items (prefix filtering:
Bayardo et al., 2007; Wang et al., 2016). Sets are therefore joined on small combinations of their
rarest items, which keeps frequent items out of the join keys. Equivalent sets are deduplicated
into a single ``kind`` and searched only once.

Hot join keys are salted, with the salt in the ``slice`` column. The first pass compares only sets
with the same salt, which gives each set a good initial match. The second pass searches the other
salts only for keys that could still yield a better match; in a cluster of similar sets, few can.

A set of more than ``MAX_PACKED_ITEMS`` items, such as that of a placeholder id, is never collected
into a single row, and is compared with an item-level join instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    nullif,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyplane.functions.fields import evaluate_once
from tallyplane.operators.joins import lookup_join, salted_join
from tallyplane.operators.ranking import build_descending_order, top_k_per_group
from tallyplane.workspace import ScratchSpace, materialize

MAX_PACKED_ITEMS = 100_000
# Wider join keys (more items per key) are more selective, but generate more combinations per set.
# Maps each key width to the maximum number of unshared items for which that width is used.
_MAX_UNSHARED_BY_KEY_WIDTH = {3: 8, 2: 40, 1: math.inf}
# Approximate number of sets that each set is compared with per join key and salt.
SETS_PER_SALT = 16
_BITMAP_WORDS = 2
# Keeps bounds conservative when floating-point error puts a value just above an integer.
_EPSILON = 1e-9


def find_most_similar_sets(
    members: DataFrame, owner_col: str, item_col: str, min_similarity: float
) -> DataFrame:
    """Return each owner's most similar other owner, if any, as ``neighbor`` and ``similarity``.

    ``members`` has a row per owner and item; duplicates are allowed. Similarity is the intersection
    size divided by the geometric mean of the set sizes, and must be at least ``min_similarity``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must lie above 0 and at most at 1")
    owner_items = members.select(owner_col, item_col).toDF("owner", "item").dropna()
    # Only sets of at least this size can match a set that is too large to pack into one row.
    large = _select_large_sets(owner_items, int(MAX_PACKED_ITEMS * min_similarity**2))
    if large is None:
        best_matches = _search_packed_sets(owner_items, min_similarity)
    else:
        oversized_owners = (
            large.filter(col("size") > MAX_PACKED_ITEMS).select("owner").distinct()
        )
        packable = lookup_join(
            owner_items, materialize(oversized_owners), ["owner"], "left_anti"
        )
        matches = _search_packed_sets(packable, min_similarity).union(
            _search_large_sets(large, min_similarity)
        )
        best_matches = top_k_per_group(
            matches, ["owner"], build_descending_order("similarity", "neighbor"), 1
        )
    return best_matches.withColumnRenamed("owner", owner_col)


def _select_large_sets(members: DataFrame, min_size: int) -> DataFrame | None:
    """Return ``owner``, ``item`` and ``size`` for sets of at least ``min_size`` distinct items.

    Returns None if no owner has that many rows, even before deduplication.
    """
    large_owners = materialize(
        members.groupBy("owner").count().filter(col("count") >= min_size)
    )
    if large_owners.isEmpty():
        return None
    items = materialize(
        lookup_join(
            members, large_owners, ["owner"], "left_semi", usage=large_owners
        ).distinct()
    )
    sizes = (
        items.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    return lookup_join(items, materialize(sizes), ["owner"])


def _search_large_sets(large: DataFrame, min_similarity: float) -> DataFrame:
    """Find similar pairs among the few very large sets by self-joining on ``item``."""
    scored = (
        salted_join(large, large.toDF("neighbor", "item", "neighbor_size"), ["item"])
        .filter(col("owner") != col("neighbor"))
        .groupBy("owner", "neighbor")
        .agg(
            expr(
                "count(*) / sqrt(double(max(size)) * max(neighbor_size)) AS similarity"
            )
        )
    )
    return scored.filter(col("similarity") >= min_similarity)


def _search_packed_sets(members: DataFrame, min_similarity: float) -> DataFrame:
    """Find each owner's best ``neighbor`` and ``similarity``, packing each set into one row."""
    sets = materialize(_encode_sets(members))
    kinds = materialize(_deduplicate_sets(sets))
    # Owners of the same kind share all items except those that are unique to one owner.
    same_kind_matches = kinds.filter(col("first") != col("last")).select(
        "kind",
        _build_match_struct(F.size("items") / col("size"), col("first"), col("last")),
    )

    def select_best_matches(matches: DataFrame, pairs: DataFrame) -> DataFrame:
        all_matches = matches.union(_offers(pairs, kinds))
        valid_matches = all_matches.filter(col("offer.similarity") >= min_similarity)
        return materialize(
            valid_matches.groupBy("kind").agg(F.max("offer").alias("offer"))
        )

    with ScratchSpace() as scratch:
        candidate_join = _CandidateJoin(kinds, min_similarity, scratch)
        best_matches = select_best_matches(
            same_kind_matches, candidate_join.within_slices()
        )
        if candidate_join.has_slices():
            best_matches = select_best_matches(
                best_matches, candidate_join.across_slices(best_matches)
            )
    best_matches = best_matches.select("kind", "offer.*")
    neighbor = coalesce(nullif("neighbor", "owner"), "other_neighbor")
    return lookup_join(sets, best_matches, ["kind"]).select(
        "owner", neighbor.alias("neighbor"), "similarity"
    )


def _encode_sets(members: DataFrame) -> DataFrame:
    """Encode each owner's set as its ``size`` and an ``items`` array of codes, rarest first.

    A code stores the item's frequency bucket in the bits above a 56-bit hash, so codes sort by
    frequency. Items that occur only once cannot be shared: they get negative codes and count only
    towards the size. Sets with the same size and codes are equivalent and have the same ``kind``.
    """
    item_counts = materialize(members.groupBy("item").count().filter(col("count") > 1))
    with_counts = lookup_join(members, item_counts, ["item"], "left", usage=item_counts)
    frequency_bucket = coalesce(floor(2 * log2("count")), lit(-1))
    code = shiftleft(frequency_bucket, 56).bitwiseOR(
        shiftrightunsigned(xxhash64("item"), 8)
    )
    return (
        with_counts.groupBy("owner")
        .agg(sort_array(collect_set(code)).alias("codes"))
        .select(
            "owner",
            F.size("codes").cast("bigint").alias("size"),
            F.filter("codes", lambda code: code >= 0).alias("items"),
        )
        .withColumn("kind", xxhash64("size", "items"))
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Return one row per ``kind``, with its smallest (``first``) and largest (``last``) owner.

    Each bit in the ``bitmap`` columns is the parity of the number of items that hash to it.
    """
    kinds = sets.groupBy("kind", "size", "items").agg(
        F.min("owner").alias("first"), F.max("owner").alias("last")
    )
    bitmap_exprs = [
        f"aggregate(items, 0L, (bits, code) -> bits ^ shiftleft("
        f"bigint(shiftright(code, 6) % {_BITMAP_WORDS} = {word}), int(code & 63)))"
        for word in range(_BITMAP_WORDS)
    ]
    return kinds.withColumns(
        {f"bitmap{word}": expr(sql) for word, sql in enumerate(bitmap_exprs)}
    )


def _build_match_struct(
    similarity: Column, neighbor: Column, other_neighbor: Column
) -> Column:
    """Build the ``offer`` struct, a match for a kind's owners. Its max is the most similar one."""
    fields = {
        "similarity": similarity,
        "neighbor": neighbor,
        "other_neighbor": other_neighbor,
    }
    return struct(*(value.alias(name) for name, value in fields.items())).alias("offer")


def _offers(pairs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Compute each pair's exact similarity and emit a match (``offer``) in both directions."""
    for side in ("small", "large"):
        pairs = pairs.join(
            _alias_join_side(kinds.select("kind", "size", "items", "first"), side), side
        )
    overlap = F.size(array_intersect("small_items", "large_items"))
    mean_size = sqrt(col("small_size") * col("large_size"))
    scored = pairs.withColumn("score", evaluate_once(overlap / mean_size))

    def build_match(side: str, other_side: str) -> Column:
        owner = col(f"{other_side}_first")
        return struct(
            col(side).alias("kind"), _build_match_struct(col("score"), owner, owner)
        )

    return scored.select(
        inline(array(build_match("small", "large"), build_match("large", "small")))
    )


def _alias_join_side(rows: DataFrame, side: str) -> DataFrame:
    """Rename ``kind`` to ``side``, and prefix all other columns except the join keys with it."""
    aliases = {"kind": side, "key": "key", "slice": "slice"}
    return rows.toDF(*(aliases.get(name, f"{side}_{name}") for name in rows.columns))


class _CandidateJoin:
    """Finds pairs of kinds, ``small`` and ``large``, that share a join key and pass exact filters.

    A key gets one salt value for every ``SETS_PER_SALT`` kinds that have it on the small side. This
    bounds the join fan-out per row, so adaptive query execution, which splits skewed partitions by
    input rows, also balances the number of output pairs.
    """

    def __init__(self, kinds: DataFrame, min_similarity: float, scratch: ScratchSpace):
        size = col("size")
        widths = _get_key_widths(min_similarity)
        min_overlap_with_larger = ceil(size * min_similarity - _EPSILON)
        # This is also the minimum size of a smaller matching set.
        min_overlap_with_smaller = ceil(size * min_similarity**2 - _EPSILON)
        small = _keys(kinds, widths, min_overlap_with_larger, smallest_size=size)
        large = _keys(
            kinds,
            widths,
            min_overlap_with_smaller,
            smallest_size=min_overlap_with_smaller,
        )
        key_stats = small.groupBy("key").agg(
            ceil(count("*") / SETS_PER_SALT).alias("n_slices"),
            F.min("size").alias("least_size"),
        )
        self._crowded = scratch.store(key_stats.filter("n_slices > 1"))
        self._small = lookup_join(small, self._crowded, ["key"], "left")
        self._large = lookup_join(large, self._crowded, ["key"], "left")
        self._min_similarity = min_similarity

    def has_slices(self) -> bool:
        return not self._crowded.isEmpty()

    def within_slices(self) -> DataFrame:
        """Return the candidate pairs with the same salt. For most keys, this is every pair."""
        threshold = lit(self._min_similarity - _EPSILON)
        return _find_candidate_pairs(
            _assign_salt(self._small), _assign_salt(self._large), threshold
        ).distinct()

    def across_slices(self, best_matches: DataFrame) -> DataFrame:
        """Return the pairs on hot keys that could improve on the best match of either kind."""
        small = self._small.withColumn("is_small", lit(True))
        large = self._large.withColumn("is_small", lit(False))
        threshold = coalesce(
            col("offer.similarity") + _EPSILON, lit(self._min_similarity - _EPSILON)
        )
        rows = (
            small.union(large).filter("n_slices > 1").join(best_matches, "kind", "left")
        )
        rows = materialize(rows.withColumn("bar", threshold).drop("offer"))
        small = rows.filter("is_small")
        large = rows.filter("NOT is_small")

        def prune_and_replicate(side: DataFrame, min_other_size: Column) -> DataFrame:
            upper_bound = col("reach") / sqrt(
                col("size") * greatest("reach", min_other_size)
            )
            all_salts = explode(sequence(lit(0), col("n_slices") - 1))
            return side.filter(upper_bound > col("bar")).withColumn("slice", all_salts)

        small_pairs = _find_candidate_pairs(
            prune_and_replicate(small, col("size")),
            _assign_salt(large),
            col("small_bar"),
        )
        large_pairs = _find_candidate_pairs(
            _assign_salt(small),
            prune_and_replicate(large, col("least_size")),
            col("large_bar"),
        )
        return small_pairs.union(large_pairs).distinct()


def _assign_salt(rows: DataFrame) -> DataFrame:
    return rows.withColumn("slice", pmod("kind", coalesce("n_slices", lit(1))))


def _find_candidate_pairs(
    small: DataFrame, large: DataFrame, threshold: Column
) -> DataFrame:
    """Join on key and salt, keeping pairs whose similarity upper bound exceeds ``threshold``."""
    joined = _alias_join_side(large, "large").join(
        _alias_join_side(small, "small"), ["key", "slice"]
    )
    small_size = col("small_size")
    large_size = col("large_size")
    # Each differing bit implies at least one item in the symmetric difference of the two sets.
    hamming_distance = sum(
        bit_count(col(f"small_bitmap{word}").bitwiseXOR(col(f"large_bitmap{word}")))
        for word in range(_BITMAP_WORDS)
    )
    max_overlap = floor(
        (col("small_n_items") + col("large_n_items") - hamming_distance) / 2
    )
    upper_bound = least("small_reach", "large_reach", max_overlap) / sqrt(
        small_size * large_size
    )
    is_ordered = expr(
        "small_size < large_size OR (small_size = large_size AND small < large)"
    )
    return joined.filter(is_ordered & (upper_bound > threshold)).select(
        "small", "large"
    )


def _get_key_widths(min_similarity: float) -> list[tuple[int, int, int]]:
    """Return the items per key by the size of a pair's smaller set: (min size, max size, width)."""

    def choose_width(size: int) -> int | None:
        min_overlap = math.ceil(size * min_similarity - _EPSILON)
        unshared = size / min_similarity**2 - size + _EPSILON
        # A set that must share all of its items can only match its own kind, so it needs no key.
        valid_widths = (
            w
            for w, limit in _MAX_UNSHARED_BY_KEY_WIDTH.items()
            if w <= min_overlap and 1 <= unshared <= limit
        )
        return next(valid_widths, None)

    runs = [
        (width, list(run))
        for width, run in groupby(range(MAX_PACKED_ITEMS + 1), choose_width)
    ]
    return [(sizes[0], sizes[-1], width) for width, sizes in runs if width]


def _keys(
    kinds: DataFrame,
    widths: Sequence[tuple[int, int, int]],
    min_overlap: Column,
    smallest_size: Column,
) -> DataFrame:
    """Generate each kind's prefix-filter join keys.

    The keys cover pairs whose smaller set has a size from ``smallest_size`` to the kind's own size.
    If two sets share ``min_overlap`` items, each skips at most ``size(items) - min_overlap`` items
    to get to the rarest shared ones. A key is therefore generated for every combination of
    ``width`` items within that many skips. ``reach`` is the maximum possible overlap if the key's
    items are the rarest shared ones.
    """
    applicable_widths = [
        when((col("size") >= low) & (smallest_size <= high), width)
        for low, high, width in widths
    ]
    rows = (
        kinds.withColumn("max_skips", (F.size("items") - min_overlap).cast("int"))
        .withColumn("width", explode(array(*applicable_widths).cast("array<int>")))
        .filter("width IS NOT NULL AND max_skips >= 0")
        .selectExpr("*", "0 AS skips", "0L AS key")
    )
    for position in range(max(_MAX_UNSHARED_BY_KEY_WIDTH)):
        skips_sql = (
            f"explode(sequence(skips, if({position} < width, max_skips, skips)))"
        )
        key_sql = f"if({position} < width, xxhash64(key, get(items, skips + {position})), key)"
        rows = rows.withColumn("skips", expr(skips_sql)).withColumn(
            "key", expr(key_sql)
        )
    bitmap_cols = [f"bitmap{word}" for word in range(_BITMAP_WORDS)]
    count_exprs = "size(items) AS n_items", "size(items) - skips AS reach"
    return rows.selectExpr("key", "kind", "size", *count_exprs, *bitmap_cols)
