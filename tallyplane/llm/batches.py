"""Executor-side helpers for slicing Arrow batches and handling ragged arrays in NumPy."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays need tens of bytes per byte of text, so tasks process each batch in slices.
SLICE_BYTES = 2 << 20


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``, or with one oversized item."""
    cumulative_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + limit, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_size(*texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` of text each. Individual texts are never split."""
    yield from slice_by_weight(sum(map(byte_lengths, texts)), SLICE_BYTES)
    # Python workers are reused across tasks, and Arrow would otherwise retain the slices' memory.
    pa.default_memory_pool().release_unused()


def text_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF over a text column, treating null as an empty string.

    Each task calls ``transform_factory`` once and applies the returned function to every slice.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for texts in batches:
            for row_slice in slice_by_text_size(texts):
                yield transform(texts[row_slice].fill_null(""))

    return arrow_udf(transform_batches, return_type)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values, and the offsets delimiting them."""
    large_values = values.cast(pa.large_binary())
    _, offsets, data = large_values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_values.offset : large_values.offset + len(large_values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and offsets measured in elements, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.diff(np.flatnonzero(is_start), append=len(values))
