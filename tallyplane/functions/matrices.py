"""NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of lists, each of length ``width``, to a matrix, skipping nulls."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten()
        .to_numpy()
        .reshape(len(list_array) - list_array.null_count, width)
    )


def to_list_array(matrix: np.ndarray, valid_mask: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, inserting nulls where ``valid_mask`` is false."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), dtype=bool)
    offsets = np.concatenate([[0], np.cumsum(valid_mask) * matrix.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~valid_mask))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def allows_overflow(function: Callable) -> Callable:
    """Suppress NumPy overflow and invalid-value warnings in the decorated function.

    Unlike ``np.errstate``, the wrapper can be pickled and sent to executors.
    """

    @wraps(function)
    def wrapper(*args):
        with np.errstate(over="ignore", invalid="ignore"):
            return function(*args)

    return wrapper
