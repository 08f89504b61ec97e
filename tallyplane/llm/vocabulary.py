"""Loading of public tokenizer files, and a per-task cache to tokenize each distinct word once."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa

from tallyplane.llm.batches import binary_array, flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Token ids are packed as little-endian 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<i4")
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_MEMO_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 130

# Returns the packed token ids of each input string.
EncodeFn = Callable[[list[str]], Sequence[bytes]]


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of valid chunk boundaries, indexed by byte pair as a 16-bit integer."""
    table = np.zeros((256, 256), bool)
    table[0x21:, list(b" \n")] = True
    table[
        np.ix_(list((ascii_letters + digits).encode()), list(punctuation.encode()))
    ] = True
    return table.ravel()


_IS_CHUNK_BOUNDARY = _build_boundary_table()


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR.

    Only the driver reads the file; its contents are shipped to the executors with the job.
    """
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has a base64 token and a rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class TokenCache:
    """Per-task cache mapping strings to their packed token ids.

    The cache stops accepting entries at a fixed size. Common words tend to appear early, so they
    are already cached by then.
    """

    def __init__(self) -> None:
        self._known, self._bytes = {}, 0

    def get(self, unique_strings: np.ndarray, encode: EncodeFn) -> np.ndarray:
        """Return the packed ids of each string, calling ``encode`` only for cache misses."""
        packed = np.fromiter(
            map(self._known.get, unique_strings), object, len(unique_strings)
        )
        is_miss = np.equal(packed, None)
        if misses := unique_strings[is_miss].tolist():
            packed[is_miss] = encoded = np.fromiter(encode(misses), object, len(misses))
            if self._bytes < _MEMO_BYTES:
                self._known.update(zip(misses, encoded))
                self._bytes += (
                    sum(map(len, misses))
                    + sum(map(len, encoded))
                    + _CACHE_ENTRY_BYTES * len(misses)
                )
        return packed


def encode_in_chunks(
    texts: pa.Array, encode: EncodeFn, cache: TokenCache
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return a flat array of token ids with per-text offsets.

    Texts are split where a space or line feed follows a non-whitespace character, and where ASCII
    punctuation follows an ASCII letter or digit. No match of the standard byte-level
    pre-tokenization pattern spans such a boundary, so chunks can be encoded independently, and most
    are cache hits.
    """
    data, text_offsets = flatten_bytes(texts)
    split_points = (
        np.flatnonzero(
            _IS_CHUNK_BOUNDARY[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        )
        + 1
    )
    after_unicode_space = (data[split_points - 1] >= 0x80) & np.isin(
        data[split_points - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points[~after_unicode_space]] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    chunks = binary_array(data, boundaries).dictionary_encode()
    unique_chunks = chunks.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
    encoded = pa.array(cache.get(unique_chunks, encode), pa.large_binary())
    packed, offsets = flatten_bytes(encoded.take(chunks.indices))
    first_chunk_indices = np.searchsorted(boundaries, text_offsets)
    return (
        packed.view(TOKEN_ID_DTYPE),
        offsets[first_chunk_indices] // TOKEN_ID_DTYPE.itemsize,
    )
