"""Byte-level BPE encoding and decoding, using recursive DuckDB queries in each Spark task.

A word starts as one row per byte. Each iteration joins adjacent token pairs to the merge table and
merges the word's leftmost lowest-rank pair; a word with no mergeable pair is finished. Words that
a task has not cached yet are encoded together in batches. No shuffle is needed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyplane.llm.batches import (
    binary_array,
    byte_lengths,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    lengths_to_positions,
    text_udf,
    slice_by_weight,
)
from tallyplane.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    TokenCache,
    encode_in_chunks,
    read_ranks,
)

# Pre-tokenization pattern. Each match is one word, and merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The recursive query rewrites the whole word on each merge, which is quadratic in word length.
# Longer words use a heap-based encoder that applies the same merges in the same order.
MAX_RECURSIVE_BYTES = 128
_BYTES_PER_QUERY = 1 << 18
_TOKENS_PER_QUERY = 1 << 18

# Each row holds a token and its successor. ``best`` selects each word's leftmost lowest-rank pair:
# its first row is dropped, its second row becomes the merged token, and later positions shift left.
_BPE_MERGE_SQL = """
WITH RECURSIVE state(word, position, token, following, finished) AS (
    SELECT word, position, token, following, false FROM word_bytes
    UNION ALL
    SELECT word,
           CASE WHEN position > place THEN position - 1 ELSE position END,
           CASE WHEN position = place + 1 THEN merged ELSE token END,
           CASE WHEN position = place - 1 THEN merged ELSE following END,
           place IS NULL
    FROM state
    LEFT JOIN (
        SELECT word, (lowest >> 16)::INTEGER AS merged, (lowest & 65535)::INTEGER AS place
        FROM (
            SELECT word, min((merged::BIGINT << 16) | position) AS lowest
            FROM state JOIN merges ON token = left_token AND following = right_token
            WHERE NOT finished
            GROUP BY word
        )
    ) AS best USING (word)
    WHERE NOT finished AND position IS DISTINCT FROM place
)
SELECT word, token FROM state WHERE finished ORDER BY word, position
"""

# DuckDB's string_agg only concatenates text, so token bytes are hex-encoded.
_DECODE_TOKENS_SQL = """
SELECT sequence, unhex(string_agg(digits, '' ORDER BY position)) AS bytes, count(*) AS n_tokens
FROM sequence_tokens JOIN tokens USING (token)
GROUP BY sequence
"""


class BytePairEncoding:
    """Column functions for BPE encoding and decoding that match tiktoken given the same ranks.

    Special tokens are encoded as ordinary text. A null text or id list is treated as empty. Rows
    are processed independently and texts are encoded in full, so duplicate rows, extra columns and
    empty DataFrames need no special handling.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._tables = spark.sparkContext.broadcast(
            (dict(ranks), build_merge_table(ranks))
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path) -> BytePairEncoding:
        """Create an encoding from the ranks in a ``.tiktoken`` file."""
        return cls(spark, read_ranks(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token ids."""
        tables = self._tables
        return text_udf(lambda: _Codec(*tables.value).encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, returning null if any id is null or out of vocabulary.

        The result may not be valid UTF-8, since a list of ids can end in the middle of a character.
        """
        tables = self._tables

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_Codec(*tables.value).decode, batches)

        return arrow_udf(decode_batches, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes, to validate an encoding."""
        tables = self._tables
        schema = "ids array<int>, decoded binary"
        return text_udf(lambda: _Codec(*tables.value).round_trip, schema)(text)


def build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """List every token pair whose concatenation is a token. The merged id is the pair's rank."""
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return pa.table(list(columns), ["left_token", "right_token", "merged"])


class _Codec:
    """Per-task codec with the vocabulary in an in-memory database and a cache of encoded words."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table):
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._memo = TokenCache()
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        tokens = {
            "token": pa.array(ranks.values(), pa.int32()),
            "digits": [*map(bytes.hex, ranks)],
        }
        self._database.from_arrow(pa.table(tokens)).create("tokens")

    def encode(self, texts: pa.Array) -> pa.Array:
        return list_array(*encode_in_chunks(texts, self._encode_chunks, self._memo))

    def decode(self, sequences: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        slices = slice_by_weight(lengths, _TOKENS_PER_QUERY)
        parts = [
            self._join_tokens(sequences[row_slice].flatten(), lengths[row_slice])
            for row_slice in slices
        ]
        return pa.chunked_array(parts, pa.binary()).combine_chunks()

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_chunks(self, chunks: list[str]) -> np.ndarray:
        chunk_words = pa.array(
            [self._split(chunk) for chunk in chunks], pa.list_(pa.binary())
        )
        words = chunk_words.flatten().dictionary_encode()
        packed_ids = pa.array(self._encode_words(words.dictionary), pa.binary()).take(
            words.indices
        )
        data, offsets = flatten_bytes(packed_ids)
        return binary_array(data, offsets[chunk_words.offsets]).to_numpy(
            zero_copy_only=False
        )

    def _encode_words(self, distinct_words: pa.Array) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed_ids = {}
        short_words = []
        for word in words:
            if word in self._ranks:
                packed_ids[word] = self._ranks[word].to_bytes(
                    TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif len(word) > MAX_RECURSIVE_BYTES:
                packed_ids[word] = np.array(
                    _encode_long_word(word, self._ranks), TOKEN_ID_DTYPE
                ).tobytes()
            else:
                short_words.append(word)
        word_array = pa.array(short_words, pa.binary())
        for row_slice in slice_by_weight(byte_lengths(word_array), _BYTES_PER_QUERY):
            packed_ids.update(
                zip(short_words[row_slice], self._contract(word_array[row_slice]))
            )
        return [packed_ids[word] for word in words]

    def _contract(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": lengths_to_run_ids(np.diff(offsets)).astype(np.int32),
            "position": lengths_to_positions(np.diff(offsets)).astype(np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        result = self._query(_BPE_MERGE_SQL, "word_bytes", columns)
        offsets = lengths_to_offsets(np.bincount(result["word"].to_numpy()))
        tokens = result["token"].to_numpy().astype(TOKEN_ID_DTYPE)
        return binary_array(tokens, offsets).to_numpy(zero_copy_only=False)

    def _join_tokens(self, tokens: pa.Array, lengths: np.ndarray) -> pa.Array:
        columns = {
            "sequence": lengths_to_run_ids(lengths).astype(np.int32),
            "position": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
        }
        result = self._query(_DECODE_TOKENS_SQL, "sequence_tokens", columns)
        decoded = [None if length else b"" for length in lengths]
        for sequence_id, data, n_tokens in zip(*result.to_pydict().values()):
            if n_tokens == lengths[sequence_id]:
                decoded[sequence_id] = data
        return pa.array(decoded, pa.binary())

    def _query(self, sql: str, view_name: str, columns: dict) -> pa.Table:
        return (
            self._database.register(view_name, pa.table(columns))
            .sql(sql)
            .to_arrow_table()
        )


def _encode_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one word in O(n log n), tracking token spans in ``ends[start]``, ``starts[end]``."""
    ends = {start: start + 1 for start in range(len(word))}
    starts = {end: start for start, end in ends.items()}
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in starts and boundary in ends:
            start, end = starts[boundary], ends[boundary]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, boundary, end))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while merge_heap:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if ends.get(start) == boundary and ends.get(boundary) == end:
            del starts[boundary], ends[boundary]
            ends[start], starts[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in ends.items()]
