"""Shingle (word n-gram) sets for a batch of texts, represented as 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from tallyplane.functions.matrices import splitmix64_mix
from tallyplane.llm.batches import (
    binary_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    lengths_to_positions,
)
from tallyplane.llm.words import Words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITMAP_BITS = 2 ** np.arange(6, 14)


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ``width``-word shingles after ASCII lowercasing. A shorter text is one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        n_words = np.bincount(words.owners, minlength=len(texts))
        positions = lengths_to_positions(n_words)
        remaining = n_words[words.owners] - positions
        padded = np.pad(words.hashes(), (0, width))
        window_hashes = np.zeros(len(positions), np.uint64)
        for step in range(width):
            window_hashes = window_hashes * _HASH_MULTIPLIER + padded[
                step : step + len(positions)
            ] * (remaining > step)

        is_shingle = (remaining >= width) | (positions == 0)
        hashes = splitmix64_mix(window_hashes[is_shingle])
        text_indices = words.owners[is_shingle]
        for start, stop in pairwise(lengths_to_offsets(np.bincount(text_indices))):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return cls(
            hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))
        )

    def each(self) -> list[np.ndarray]:
        """Split the hashes into one array per set."""
        return np.split(self.hashes, lengths_to_offsets(self.sizes)[1:-1])

    def select(self, mask: np.ndarray) -> ShingleSets:
        """Return the sets selected by a boolean mask."""
        return ShingleSets(self.hashes[np.repeat(mask, self.sizes)], self.sizes[mask])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return list(map(xxh3_128_digest, self.each()))

    def bitmaps(self) -> pa.Array:
        """Return a parity bitmap for each set, with a power-of-two length.

        Each bit is the parity of the number of shingles that hash to it. The Hamming distance
        between two bitmaps, folded to the same length, is a lower bound on the size of the sets'
        symmetric difference.
        """
        n_bits = _BITMAP_BITS[np.searchsorted(_BITMAP_BITS[:-1], 2 * self.sizes)]
        offsets = lengths_to_offsets(n_bits)
        set_indices = lengths_to_run_ids(self.sizes)
        bit_indices = offsets[set_indices] + (
            self.hashes.view(np.int64) & (n_bits[set_indices] - 1)
        )
        return binary_array(
            np.packbits(np.bincount(bit_indices, minlength=offsets[-1]) & 1),
            offsets // 8,
        )


def fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold the bitmaps to the length of the shortest and return rows of 64-bit words."""
    n_words = min(map(len, bitmaps)) // 8
    reshaped = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_words) for bitmap in bitmaps
    )
    return np.array([np.bitwise_xor.reduce(segments) for segments in reshaped])
