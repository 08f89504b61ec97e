"""Sparse vectors of any dimension, represented as a struct of ``indices`` and ``values``.

The time and memory cost of hashing, projection and distance scales with the stored entries only.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    nvl,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyplane.functions.fields import is_finite, quote_name
from tallyplane.functions.hyperplanes import pack_signature
from tallyplane.functions.matrices import allows_overflow, to_list_array

SPARSE_VECTOR_SCHEMA = "struct<indices: array<bigint>, values: array<double>>"
_POOL_SIZE = 1 << 20
_ENTRIES_PER_PRODUCT = 4096


def as_sparse(df: DataFrame, col_name: str) -> Column:
    """Cast a column of ML vectors or ``indices``/``values`` structs to ``SPARSE_VECTOR_SCHEMA``."""
    data_type = df.schema[col_name].dataType
    column = col(quote_name(col_name))
    if isinstance(data_type, VectorUDT):
        column = unwrap_udt(column)
    elif not (
        isinstance(data_type, StructType)
        and {"indices", "values"} <= set(data_type.names)
    ):
        raise TypeError(
            f"Column {col_name} must hold sparse vectors, not {data_type.simpleString()}"
        )
    indices = coalesce(
        column["indices"], transform(column["values"], lambda _, index: index)
    )
    return when(
        column.isNotNull(), struct(indices, column["values"]).cast(SPARSE_VECTOR_SCHEMA)
    )


def is_valid_sparse_vector(vector: Column) -> Column:
    """Return whether the indices are unique and non-null with one finite value each. Never null."""
    indices = vector["indices"]
    values = vector["values"]
    n_distinct = size(array_distinct(array_compact(indices)))
    has_valid_indices = (n_distinct == size(indices)) & (size(indices) == size(values))
    return coalesce(has_valid_indices & forall(values, is_finite), lit(False))


def sparse_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two valid sparse vectors; null if either is null."""
    maps = (
        map_from_arrays(vector["indices"], vector["values"]) for vector in (left, right)
    )
    zero = lit(0.0)
    squared_diffs = map_zip_with(
        *maps, lambda _, a, b: F.pow(nvl(a, zero) - nvl(b, zero), 2)
    )
    return sqrt(aggregate(map_values(squared_diffs), zero, lambda acc, x: acc + x))


class SparseHyperplanes(NamedTuple):
    """Gaussian random hyperplanes through the origin, for sparse vectors of any dimension.

    Normals are never stored. For each dimension, the coefficients of all planes are a contiguous
    window into a seeded pool of random numbers, starting at the hash of that dimension's index.
    """

    n_bands: int
    band_size: int
    seed: int = 0

    def signature(self, vector: Column) -> Column:
        """Return each plane's hash as ``array<int>``. Vectors must be valid or null."""
        n_planes = self.n_bands * self.band_size
        signs = self._products(
            vector, 0, n_planes, lambda x: np.int8(x > 0) * 2 - 1, "tinyint"
        )
        return signs.cast("array<int>")

    def buckets_of(self, signature: Column) -> Column:
        """Return each band's bucket as ``array<bigint>``, computed from a stored signature."""
        band_planes = np.arange(self.n_bands * self.band_size).reshape(self.n_bands, -1)
        return pack_signature(signature, band_planes)

    def projection(self, vector: Column, dimension: int) -> Column:
        """Return a dense random projection on additional planes, roughly preserving distances."""
        first_plane = self.n_bands * self.band_size
        scale = np.sqrt(dimension)
        return self._products(
            vector, first_plane, dimension, lambda x: x / scale, "double"
        )

    def _products(
        self,
        vector: Column,
        first_plane: int,
        n_planes: int,
        postprocess: Callable[[np.ndarray], np.ndarray],
        element_type: str,
    ) -> Column:
        seed = self.seed % 2**32

        @allows_overflow
        def project_batch(offsets: pa.Array, values: pa.Array) -> pa.Array:
            pool = np.random.RandomState(seed).standard_normal(
                _POOL_SIZE + first_plane + n_planes
            )
            windows = np.lib.stride_tricks.sliding_window_view(
                pool[first_plane:], n_planes
            )
            flat_offsets = offsets.flatten().to_numpy()
            flat_values = values.flatten().to_numpy()
            sizes = values.drop_null().value_lengths().to_numpy()
            products = np.zeros((len(sizes), n_planes))
            for row, (row_start, row_end) in zip(
                products, pairwise([0, *sizes.cumsum()])
            ):
                for chunk_start in range(row_start, row_end, _ENTRIES_PER_PRODUCT):
                    chunk = slice(
                        chunk_start, min(chunk_start + _ENTRIES_PER_PRODUCT, row_end)
                    )
                    row += np.einsum(
                        "i,ij->j", flat_values[chunk], windows[flat_offsets[chunk]]
                    )
            return to_list_array(
                postprocess(np.nan_to_num(products)), np.array(values.is_valid())
            )

        offsets = transform(
            vector["indices"], lambda index: pmod(xxhash64(index), _POOL_SIZE)
        )
        return arrow_udf(project_batch, f"array<{element_type}>")(
            offsets, vector["values"]
        )
