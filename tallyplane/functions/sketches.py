"""Scalar quantization of vectors to int8, with a known bound on the quantization error."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyplane.functions.matrices import to_matrix

_SCALE_BYTES = 8
_MAX_QUANTIZED_VALUE = 127


def quantize_vector(vector: Column, dimension: int) -> Column:
    """Encode each vector as a scale followed by int8 values. Vectors must be valid or null."""

    def quantize_batch(batch: pa.Array) -> pa.Array:
        vectors = to_matrix(batch, dimension)
        valid_mask = np.array(batch.is_valid())
        scales = (
            np.abs(vectors).max(axis=1, keepdims=True) / _MAX_QUANTIZED_VALUE
            + np.finfo(float).tiny
        )
        encoded = np.hstack(
            [scales.view(np.int8), np.rint(vectors / scales).astype(np.int8)]
        )
        buffers = [None, pa.py_buffer(encoded.tobytes())]
        packed = pa.Array.from_buffers(
            pa.binary(encoded.shape[1]), len(encoded), buffers
        )
        return packed.cast(pa.binary()).take(
            pa.array(valid_mask.cumsum() - 1, mask=~valid_mask)
        )

    return arrow_udf(quantize_batch, "binary")(vector)


def dequantize_vectors(sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the dequantized vectors and an upper bound on each one's distance to its original."""
    raw_bytes = b"".join(sketches.to_numpy(zero_copy_only=False))
    encoded = np.frombuffer(raw_bytes, np.int8).reshape(len(sketches), -1)
    scales = encoded[:, :_SCALE_BYTES].copy().view(float)
    quantized = encoded[:, _SCALE_BYTES:]
    with np.errstate(over="ignore"):
        return np.nan_to_num(quantized * scales), scales[:, 0] * (
            0.501 * np.sqrt(quantized.shape[1])
        )
