"""Span comparison and document fingerprints from prefix polynomial hashes (Karp and Rabin, 1987).

A single pass hashes every prefix of a text modulo two primes. Any span's hash can be derived from
two prefix hashes, so spans are compared in constant time and the longest common extension is found
by binary search. The collision probability is about 2^-62 per comparison. The bases are fixed so
that stored fingerprints stay comparable; the hashes do not resist adversarial collisions.

Positions are 0-based, and positions and lengths are in code points. A null text is treated as
empty. Texts are hashed in full.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, lit

# Upper bound on the number of prefix hashes in a fingerprint, and likewise for suffix hashes.
MAX_CHECKPOINTS = 32
# The two largest primes below 2^31, and an arbitrary base for each.
_MODULI = np.array([[2_147_483_647], [2_147_483_629]])
_BASES = np.array([[1_103_515_245], [1_664_525_123]])
_CHECKPOINT_DIGITS = 8


def fingerprint_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, ``n_chars`` and ``fingerprint`` of each row.

    Rows are processed independently, even if their ids are null or duplicated. Other columns are
    ignored, and empty input produces no rows.
    """
    n_chars = coalesce(F.length(text_col), lit(0)).cast("long")
    return docs.select(
        id_col, n_chars.alias("n_chars"), fingerprint(text_col).alias("fingerprint")
    )


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic, bounded-length fingerprint: ``length:hash:prefixes:suffixes``.

    Prefixes and suffixes are hashed at checkpoints, which are multiples of a power-of-two stride,
    so that checkpoints still align between texts of different lengths.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        powers = PowerTable()
        prefix_hashes = (PrefixHashes(text.as_py() or "", powers) for text in texts)
        return pa.array(map(PrefixHashes.fingerprint, prefix_hashes), pa.string())

    return arrow_udf(fingerprint_batch, "string")(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text in a common prefix or suffix.

    The result is 1 only for equal texts, including two empty ones, and null if either fingerprint
    is null. The common prefix and suffix are each rounded down to a checkpoint, losing less than
    1/16 of the longer text.
    """

    def compare_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_similarity, left_batch.to_pylist(), right_batch.to_pylist()),
            pa.float64(),
        )

    return arrow_udf(compare_batch, "double")(left, right)


def longest_common_extensions(
    left: Column | str,
    right: Column | str,
    left_starts: Column | str,
    right_starts: Column | str,
) -> Column:
    """Return the number of consecutive matching code points from each pair of start positions.

    The starts are two arrays of equal length; a null array is treated as empty. A null or
    out-of-bounds start yields null. Each text is hashed once, regardless of the number of starts.
    """

    def compute_extensions(*columns: pa.Array) -> pa.Array:
        powers, extensions = PowerTable(), []
        for row in zip(*columns):
            text, other_text, starts, other_starts = (value.as_py() for value in row)
            hashes, other_hashes = PrefixHashes(text or "", powers), PrefixHashes(
                other_text or "", powers
            )
            start_pairs = zip(starts or (), other_starts or (), strict=True)
            extensions.append(
                [hashes.common_extension(a, other_hashes, b) for a, b in start_pairs]
            )
        return pa.array(extensions, pa.list_(pa.int64()))

    return arrow_udf(compute_extensions, "array<long>")(
        left, right, left_starts, right_starts
    )


def spans_equal(
    left: Column | str,
    right: Column | str,
    left_start: Column,
    right_start: Column,
    length: Column,
) -> Column:
    """Check that the spans of ``length`` code points at both starts are in bounds and equal."""
    match_length = longest_common_extensions(
        left, right, array(left_start), array(right_start)
    )[0]
    return coalesce(match_length >= length, lit(False))


class PowerTable:
    """Cached powers of the bases and their modular inverses, grown to fit the longest text seen."""

    def __init__(self) -> None:
        inverses = [
            [pow(int(b), -1, int(m))] for b, m in zip(_BASES.flat, _MODULI.flat)
        ]
        self._steps = np.stack([_BASES, inverses])
        self._table = np.ones_like(self._steps)

    def up_to(self, exponent: int) -> np.ndarray:
        """Return powers up to at least ``exponent``, indexed by (base/inverse, modulus, power)."""
        while self._table.shape[2] <= exponent:
            self._table = np.concatenate(
                [self._table, self._table * self._steps % _MODULI], axis=2
            )
            self._steps = self._steps * self._steps % _MODULI
        return self._table


class PrefixHashes:
    """Prefix sums of ``(code point + 1) * base ** position`` for one text."""

    def __init__(self, text: str, powers: PowerTable):
        self.length = len(text)
        base_powers, self._falling = powers.up_to(self.length)
        terms = (np.frombuffer(text.encode("utf-32-le"), "<u4") + 1) * base_powers[
            :, : self.length
        ]
        self._sums = np.zeros((len(_MODULI), self.length + 1), np.int64)
        np.cumsum(terms % _MODULI, axis=1, out=self._sums[:, 1:])

    def span_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the position-independent 62-bit hash of each span."""
        span_sums = (self._sums[:, stops] - self._sums[:, starts]) % _MODULI
        high, low = span_sums * self._falling[:, starts] % _MODULI
        return high << 31 | low

    def common_extension(
        self, start: int, other: PrefixHashes, other_start: int
    ) -> int | None:
        """Return the length of the longest common span beginning at the given start positions."""
        if start is None or other_start is None:
            return None
        max_length = min(self.length - start, other.length - other_start)
        if min(start, other_start, max_length) < 0:
            return None

        def spans_match(length: int) -> bool:
            hashes = self.span_hashes([start], [start + length])
            return (
                hashes[0] == other.span_hashes([other_start], [other_start + length])[0]
            )

        return _find_longest_match(spans_match, max_length)

    def fingerprint(self) -> str:
        """Serialize the length, the full hash, and 32-bit prefix and suffix checkpoint hashes."""
        stride = _checkpoint_stride(self.length)
        checkpoints = np.arange(stride, self.length + 1, stride)
        starts = np.concatenate([[0], 0 * checkpoints, self.length - checkpoints])
        hashes = self.span_hashes(
            starts, starts + np.concatenate([[self.length], checkpoints, checkpoints])
        )
        digits = hashes[1:].astype(">u4").tobytes().hex()
        suffix_offset = _CHECKPOINT_DIGITS * len(checkpoints)
        return f"{self.length}:{hashes[0]:016x}:{digits[:suffix_offset]}:{digits[suffix_offset:]}"


def _checkpoint_stride(length: int) -> int:
    """Return the smallest power-of-two stride giving fewer than ``MAX_CHECKPOINTS`` checkpoints."""
    return 1 << (length // MAX_CHECKPOINTS).bit_length()


def _find_longest_match(is_match: Callable[[int], bool], limit: int) -> int:
    """Binary search for the largest n up to ``limit`` for which ``is_match(n)`` is true."""
    return bisect_left(range(1, limit + 1), True, key=lambda n: not is_match(n))


def _compute_similarity(left: str | None, right: str | None) -> float | None:
    if left is None or right is None:
        return None
    if left == right:
        return 1.0
    short_parts, long_parts = sorted(
        (left.split(":"), right.split(":")), key=lambda parts: int(parts[0])
    )
    short_length = int(short_parts[0])
    long_length = int(long_parts[0])
    stride = _checkpoint_stride(long_length)
    stride_ratio = stride // _checkpoint_stride(short_length)

    def get_hash(digits: str, checkpoint: int) -> str:
        return digits[
            (checkpoint - 1) * _CHECKPOINT_DIGITS : checkpoint * _CHECKPOINT_DIGITS
        ]

    def count_matching_checkpoints(fine: str, coarse: str) -> int:
        return _find_longest_match(
            lambda n: get_hash(fine, n * stride_ratio) == get_hash(coarse, n),
            short_length // stride,
        )

    shared_length = stride * sum(
        map(count_matching_checkpoints, short_parts[2:], long_parts[2:])
    )
    return min(shared_length, short_length, long_length - 1) / long_length
