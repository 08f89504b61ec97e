"""PartEnum signature generation (Arasu, Ganti and Kaushik, 2006) and collision detection.

Sets are grouped into size bands. Within a band, the Jaccard threshold gives an upper bound k on the
Hamming distance between two similar shingle sets. The shingle domain is partitioned into more than
k / 2 groups, so at least one group contains at most one difference. Each group is split into parts,
and each leave-one-out subset of those parts produces a signature: the hash of the set's shingles in
that subset. Similar sets are therefore guaranteed to share a signature.

Slightly more groups are used than required, so similar sets share several signatures and each set
can drop its least selective ones: those that are empty or contain only boilerplate. All sets rank
signatures the same way, so two similar sets both retain their highest-ranked shared signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyplane.functions.matrices import splitmix64_mix
from tallyplane.llm.batches import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_run_ids,
    lengths_to_positions,
    run_lengths,
    slice_by_text_size,
)
from tallyplane.llm.shingles import ShingleSets
from tallyplane.operators.joins import get_shuffle_partitions

PARTS_PER_GROUP = 3
# A signature shared by more sets than this forms a large bucket, whose pairs are never enumerated.
MAX_SMALL_BUCKET_SIZE = 4
SHARD_SHINGLES = 1 << 20
_BAND_RATIO = 1.5
_SPARE_GROUPS = 0.15
_SIGNATURES_PER_FLUSH = 1 << 20
_COMMON_BITS = 24


class PartEnum:
    """Signature scheme for a given Jaccard threshold. All bounds use exact integer arithmetic."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self._low, self._high = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._band_tops = np.unique(np.ceil(_BAND_RATIO ** np.arange(64))).astype(
            np.int64
        )

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest Hamming distance at which sets of these sizes meet the threshold."""
        return (
            (size + other_size) * (self._high - self._low) // (self._high + self._low)
        )

    def signatures(
        self, sets: ShingleSets, is_rare: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of all sets and the set index of each signature.

        A pair collides in the size band of its larger set, so each set generates signatures for
        every band from its own to that of its largest possible match. ``is_rare`` must be a
        function of the shingle alone.
        """
        max_match_sizes = sets.sizes * self._high // self._low
        first_band, last_band = np.searchsorted(
            self._band_tops, [sets.sizes, max_match_sizes]
        )
        signatures, set_indices = [], []
        for band_offset in range((last_band - first_band).max() + 1):
            in_band = (first_band + band_offset <= last_band) & (sets.sizes > 0)
            band_signatures, band_set_indices = self._sign(
                sets.select(in_band),
                is_rare[np.repeat(in_band, sets.sizes)],
                self._band_tops[first_band[in_band] + band_offset],
                max_match_sizes[in_band],
            )
            signatures.append(band_signatures)
            set_indices.append(np.flatnonzero(in_band)[band_set_indices])
        return np.concatenate(signatures), np.concatenate(set_indices)

    def _sign(
        self,
        sets: ShingleSets,
        is_rare: np.ndarray,
        band_limits: np.ndarray,
        max_match_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        n_groups = (
            self.max_difference(band_limits, band_limits) * (1 + _SPARE_GROUPS) // 2
        ).astype(np.int64) + 1
        n_parts = n_groups * PARTS_PER_GROUP
        part_offsets = lengths_to_offsets(n_parts)
        shingle_set_indices = lengths_to_run_ids(sets.sizes)
        part_indices = part_offsets[shingle_set_indices] + (
            (sets.hashes >> 33).view(np.int64) * n_parts[shingle_set_indices] >> 31
        )

        def leave_one_out_sums(values: np.ndarray) -> np.ndarray:
            sums = np.zeros(part_offsets[-1], values.dtype)
            np.add.at(sums, part_indices, values)
            groups = sums.reshape(-1, PARTS_PER_GROUP)
            return (groups.sum(axis=1, keepdims=True) - groups).ravel()

        set_indices = lengths_to_run_ids(n_parts)
        positions = lengths_to_positions(n_parts)
        subset_salts = splitmix64_mix(
            splitmix64_mix(band_limits.view(np.uint64))[set_indices]
            + positions.view(np.uint64)
        )
        signatures = splitmix64_mix(leave_one_out_sums(sets.hashes) + subset_salts)

        # The first difference in a group changes all but one of its signatures. A second difference
        # can change the remaining one.
        k = self.max_difference(sets.sizes, np.minimum(band_limits, max_match_sizes))
        max_mismatches = (PARTS_PER_GROUP - 2) * np.minimum(k, n_groups) + k
        n_rare = np.minimum(leave_one_out_sums(is_rare.astype(np.int64)), 255)
        selected = np.argsort(set_indices * 256 - n_rare, kind="stable")[
            positions <= max_mismatches[set_indices]
        ]
        return signatures[selected], set_indices[selected]


def find_signature_collisions(
    texts: DataFrame,
    scheme: PartEnum,
    width: int,
    common_shingles: np.ndarray,
    total_shingles: int,
) -> DataFrame:
    """Find texts that share a signature. The input must have ``id`` and ``text`` columns.

    Small buckets produce (``id``, ``other``) pairs, where ``other`` is the larger ID. Large buckets
    produce one (``bucket``, ``id``) row per member. Nearly all signatures occur only once, so they
    are shuffled as packed arrays instead of individual rows. ``common_shingles`` lists boilerplate
    shingles and affects performance only. Among texts with identical shingle sets, all but the one
    with the smallest ID may be omitted.
    """
    n_partitions = get_shuffle_partitions(texts)
    n_shards = n_partitions * (total_shingles // (SHARD_SHINGLES * n_partitions) + 1)

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_rare = np.ones(1 << _COMMON_BITS, bool)
        is_rare[common_shingles % len(is_rare)] = False
        signatures, ids = [], []
        for batch in batches:
            for row_slice in slice_by_text_size(batch["text"]):
                sets, set_ids = _deduplicate_sets(batch[row_slice], width)
                slice_signatures, set_indices = scheme.signatures(
                    sets, is_rare[sets.hashes % len(is_rare)]
                )
                signatures.append(slice_signatures)
                ids.append(set_ids[set_indices])
                if sum(map(len, ids)) >= _SIGNATURES_PER_FLUSH:
                    yield _shard_signatures(
                        np.concatenate(signatures), np.concatenate(ids), n_shards
                    )
                    signatures, ids = [], []
        if ids:
            yield _shard_signatures(
                np.concatenate(signatures), np.concatenate(ids), n_shards
            )

    packed_df = texts.mapInArrow(
        generate_signatures, "shard int, signatures binary, ids binary"
    )
    shards = packed_df.repartitionById(n_partitions, "shard").groupBy("shard")
    return shards.applyInArrow(
        _find_shard_collisions, "bucket long, id long, other long"
    ).distinct()


def _deduplicate_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[ShingleSets, np.ndarray]:
    """Return the distinct shingle sets in the batch and the smallest ID for each."""
    sorted_batch = batch.sort_by("id")
    sets = ShingleSets.of(sorted_batch["text"], width)
    is_first = np.zeros(len(batch), bool)
    is_first[np.unique(np.array(sets.digests(), "V16"), return_index=True)[1]] = True
    return sets.select(is_first), sorted_batch["id"].to_numpy()[is_first]


def _shard_signatures(
    signatures: np.ndarray, ids: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Pack signatures by shard, using the lowest bit to flag buckets already large in this batch.

    Only the first member of a flagged bucket goes to the signature's own shard, where it marks the
    bucket as large for members from other tasks. The rest are salted by ID so that a hot signature
    does not skew any shard.
    """
    bucket_keys = signatures >> 1
    order = np.argsort(bucket_keys)
    bucket_sizes = run_lengths(bucket_keys[order])
    in_large_bucket = np.zeros(len(bucket_keys), bool)
    in_large_bucket[order] = np.repeat(
        bucket_sizes > MAX_SMALL_BUCKET_SIZE, bucket_sizes
    )
    is_salted = in_large_bucket.copy()
    is_salted[np.minimum.reduceat(order, lengths_to_offsets(bucket_sizes)[:-1])] = False
    shard_ids = (
        bucket_keys + splitmix64_mix(ids.view(np.uint64)) * is_salted
    ) % n_shards

    order = np.argsort(shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable")
    offsets = lengths_to_offsets(run_lengths(shard_ids[order]))
    columns = {
        "shard": shard_ids[order[offsets[:-1]]].astype(np.int32),
        "signatures": binary_array(
            (bucket_keys << 1 | in_large_bucket)[order], offsets
        ),
        "ids": binary_array(ids[order], offsets),
    }
    return pa.record_batch(columns)


def _find_shard_collisions(shard: pa.Table) -> pa.Table:
    flagged_keys, ids = (
        flatten_bytes(shard[name].combine_chunks())[0].view(np.int64)
        for name in ("signatures", "ids")
    )
    order = np.argsort(flagged_keys)
    flagged_keys = flagged_keys[order]
    ids = ids[order]
    bucket_keys = flagged_keys >> 1
    bucket_sizes = run_lengths(bucket_keys)
    in_large_bucket = np.repeat(
        (bucket_sizes > MAX_SMALL_BUCKET_SIZE)
        | (flagged_keys[bucket_sizes.cumsum() - 1] & 1 == 1),
        bucket_sizes,
    )

    collisions = [
        (
            bucket_keys[in_large_bucket],
            ids[in_large_bucket],
            pa.nulls(in_large_bucket.sum(), pa.int64()),
        )
    ]
    for lag in range(1, MAX_SMALL_BUCKET_SIZE):
        indices = np.flatnonzero(
            (bucket_keys[:-lag] == bucket_keys[lag:]) & ~in_large_bucket[lag:]
        )
        collisions.append(
            (
                pa.nulls(len(indices), pa.int64()),
                *np.sort([ids[indices], ids[indices + lag]], axis=0),
            )
        )
    return pa.concat_tables(
        pa.table(list(columns), ["bucket", "id", "other"]) for columns in collisions
    )
