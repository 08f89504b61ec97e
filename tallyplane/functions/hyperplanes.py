"""Random-hyperplane locality-sensitive hashing (Charikar, 2002) as column expressions.

A plane's hash is 1 if a vector's dot product with its normal is positive, and -1 otherwise.
Planes are grouped into bands, and two vectors share a *bucket* in a band if their hashes match on
all of its planes. Each batch is hashed with one matrix multiplication, which Spark has no built-in
function for.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    from_json,
    lit,
    transform,
    zip_with,
)

from tallyplane.functions.fields import bind_once
from tallyplane.functions.matrices import allows_overflow, to_list_array, to_matrix
from tallyplane.functions.vectors import dot

MAX_BAND_PLANES = 63
MAX_PLANES = 65_536


class Hyperplanes:
    """Hyperplanes through the origin. ``bands`` maps planes to bands, by default one band each.

    These hashes depend only on direction, and neighbours near the origin can differ by any angle.
    With ``offsets``, each plane becomes a family of parallel planes: the hash flips whenever the
    dot product plus the offset crosses an integer. Collision probability then depends only on
    distance.
    """

    def __init__(
        self,
        normals: Sequence[Sequence[float]],
        bands: Sequence[int] | None = None,
        offsets: Sequence[float] | None = None,
    ):
        self.normals = np.array(normals, dtype=np.float64)
        if (
            self.normals.ndim != 2
            or not self.normals.size
            or not np.isfinite(self.normals).all()
        ):
            raise ValueError("Normals must be one or more finite vectors of one length")
        self.bands = (
            np.arange(len(self.normals))
            if bands is None
            else np.array(bands, dtype=int)
        )
        if self.bands.shape != (len(self.normals),):
            raise ValueError("Every plane needs one band")
        self.offsets = None if offsets is None else np.array(offsets, dtype=np.float64)
        if offsets is not None and self.offsets.shape != self.bands.shape:
            raise ValueError("Every plane needs one offset")
        self.dimension = self.normals.shape[1]
        self.band_labels = np.unique(self.bands).tolist()
        self.n_bands = len(self.band_labels)
        self.band_planes = [
            np.flatnonzero(self.bands == label) for label in self.band_labels
        ]
        if max(map(len, self.band_planes)) > MAX_BAND_PLANES:
            raise ValueError(f"A band holds at most {MAX_BAND_PLANES} planes")

    @classmethod
    def from_table(cls, planes_df: DataFrame) -> Hyperplanes:
        """Load planes from a DataFrame of ``plane_id``, ``band`` and ``normal``, ordered by id."""
        rows = (
            planes_df.orderBy("plane_id")
            .limit(MAX_PLANES + 1)
            .select("normal", "band")
            .collect()
        )
        if len(rows) > MAX_PLANES:
            raise ValueError(f"A model holds at most {MAX_PLANES} planes")
        return cls([row.normal for row in rows], [row.band for row in rows])

    @classmethod
    def draw(
        cls, dimension: int, n_bands: int, band_size: int, seed: int
    ) -> Hyperplanes:
        """Sample normals with equally likely 1 or -1 entries, distinct until all have been used."""
        rng = random.Random(seed)
        normals = []
        seen = set()
        while len(normals) < n_bands * band_size:
            bits = rng.getrandbits(dimension)
            if bits not in seen or len(seen) == 2**dimension:
                normals.append([1 if bits >> i & 1 else -1 for i in range(dimension)])
                seen.add(bits)
        return cls(normals, np.arange(len(normals)) // band_size)

    def signature(self, vector: Column) -> Column:
        """Return each plane's hash as ``array<int>``. Vectors must be valid or null."""
        sign_udf = self._column(
            lambda vectors: self.sides(vectors) * np.int8(2) - 1, "array<tinyint>"
        )
        return sign_udf(vector).cast("array<int>")

    def buckets(self, vector: Column) -> Column:
        """Return each band's bucket as ``array<bigint>``. Vectors must be valid or null."""
        return self._column(self.bucket_matrix, "array<bigint>")(vector)

    def buckets_of(self, signature: Column) -> Column:
        """Compute the same result as ``buckets`` from a stored signature, without a Python UDF."""
        return pack_signature(signature, self.band_planes)

    def shares_bucket(self, col_name: str, query_vector: np.ndarray) -> Column:
        """Return whether each valid vector shares a bucket with the query, computed in the JVM.

        This generates one dot product expression per plane, so it suits models with few planes.
        """
        if self.offsets is not None:
            raise ValueError("Only planes through the origin can be spelled out")
        query_sides = self.sides(query_vector[np.newaxis])[0].tolist()
        same_side = [
            (dot(col_name, normal) > 0) == side
            for normal, side in zip(self.normals, query_sides)
        ]
        return reduce(
            or_,
            (reduce(and_, (same_side[p] for p in band)) for band in self.band_planes),
        )

    def agreement(self, left_buckets: Column, right_buckets: Column) -> Column:
        """Return the fraction of matching plane hashes for two vectors, given their ``buckets``."""
        hamming_distances = zip_with(
            left_buckets,
            right_buckets,
            lambda left, right: bit_count(left.bitwiseXOR(right)),
        )
        n_planes = len(self.normals)
        return (
            aggregate(hamming_distances, lit(n_planes), lambda acc, x: acc - x)
            / n_planes
        )

    @allows_overflow
    def sides(self, vectors: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of whether the hash is 1, for each vector and plane."""
        products = vectors @ self.normals.T
        margins = products
        if self.offsets is not None:
            margins = _fractional_part(products + self.offsets + 0.5) - 0.5
        # Matrix multiplication may sum each row in a different order. Where rounding error could
        # flip the hash, recompute the sum left to right so equal vectors always get equal hashes.
        tolerance = (
            self.dimension * np.finfo(np.float64).eps * np.abs(self.normals).max()
        )
        near_boundary = ~(
            np.abs(margins) >= tolerance * np.abs(vectors).sum(axis=1, keepdims=True)
        )
        for plane in np.flatnonzero(near_boundary.any(axis=0)):
            rows = np.flatnonzero(near_boundary[:, plane])
            products[rows, plane] = np.cumsum(
                vectors[rows] * self.normals[plane], axis=1
            )[:, -1]
        if self.offsets is None:
            return products > 0
        return _fractional_part((products + self.offsets) / 2) < 0.5

    def bucket_matrix(self, vectors: np.ndarray) -> np.ndarray:
        """Pack hashes into one integer per row and band, with the first plane in the lowest bit."""
        sides = self.sides(vectors)
        return np.column_stack(
            [
                sides[:, planes] @ (1 << np.arange(len(planes)))
                for planes in self.band_planes
            ]
        )

    def _column(self, hash_func: Callable[[np.ndarray], np.ndarray], return_type: str):
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
            return to_list_array(
                hash_func(to_matrix(vectors, self.dimension)), valid_mask
            )

        return arrow_udf(hash_vectors, return_type)


def pack_signature(signature: Column, band_planes: Sequence[np.ndarray]) -> Column:
    """Pack a signature into one integer per band, with the first plane in the lowest bit."""
    bands_json = json.dumps([planes[::-1].tolist() for planes in band_planes])
    bands = from_json(lit(bands_json), "array<array<int>>")
    zero = lit(0).cast("long")

    def pack_band(hashes: Column, planes: Column) -> Column:
        return aggregate(
            planes, zero, lambda acc, plane: acc * 2 + (hashes[plane] > 0).cast("int")
        )

    return bind_once(
        signature,
        lambda hashes: transform(bands, lambda planes: pack_band(hashes, planes)),
    )


def _fractional_part(values: np.ndarray) -> np.ndarray:
    return values - np.floor(values)
