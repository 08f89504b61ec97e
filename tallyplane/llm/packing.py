"""Pack tokenized documents into training sequences with best-two-fit bin packing.

Only documents longer than one sequence are split. Pieces are hash-partitioned into pools of bounded
size, and each pool is packed independently: a sequence is filled greedily, largest piece first, and
its smallest piece is then swapped for two unpacked pieces if they leave less unused space (Friesen
and Langston, 1991). Pooling adds at most one partially filled sequence per pool, out of thousands.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from tallyplane.llm.batches import (
    binary_array,
    byte_lengths,
    lengths_to_offsets,
    lengths_to_run_ids,
    lengths_to_positions,
    slice_by_text_size,
)
from tallyplane.llm.vocabulary import TOKEN_ID_DTYPE, TokenCache, encode_in_chunks
from tallyplane.operators.joins import get_shuffle_partitions
from tallyplane.workspace import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_POOL = 16_384
_ADDRESS = ["file", "row_no"]
_PLACEMENT = ["sequence_id", "offset"]
_CHUNKS_PER_CALL = 128


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (binary, little-endian 32-bit). Only a document's first piece can be
    shorter than ``capacity``. ``tokenizer_path`` points to a ``tokenizers`` JSON file. The
    tokenizer adds no special tokens and encodes special token strings as ordinary text.

    A null or empty text produces one piece containing only ``eos_token_id``. Rows with null or
    duplicate IDs are processed like any other. Other columns are ignored, and empty input produces
    no pieces.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_json_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenize = _BatchTokenizer(tokenizer_json_bc.value)
        for batch in batches:
            for row_slice in slice_by_text_size(batch["text"]):
                token_ids, offsets = tokenize(batch["text"][row_slice].fill_null(""))
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts_df = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _BatchTokenizer:
    """Tokenizes a batch of texts into a flat array of token IDs and per-text offsets."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._splits_at_spaces = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._memo = TokenCache()
        # A byte-level vocabulary uses one character per byte, so string length equals byte length.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._splits_at_spaces:
            return encode_in_chunks(texts, self._encode_chunks, self._memo)
        token_ids = [self._encode([text]) for text in texts.to_pylist()]
        return np.concatenate(token_ids), lengths_to_offsets(list(map(len, token_ids)))

    def _encode_chunks(self, chunks: list[str]) -> np.ndarray:
        starts = range(0, len(chunks), _CHUNKS_PER_CALL)
        token_ids = np.concatenate(
            [self._encode(chunks[start : start + _CHUNKS_PER_CALL]) for start in starts]
        )
        byte_offsets = lengths_to_offsets(byte_lengths(pa.array(chunks)))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), byte_offsets
        )
        return binary_array(token_ids, token_offsets).to_numpy(zero_copy_only=False)

    def _encode(self, parts: list[str]) -> np.ndarray:
        """Encode each part independently and return the concatenated token IDs."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (doc_lengths - 1) // capacity + 1
    doc_indices = lengths_to_run_ids(piece_counts)
    piece_indices = lengths_to_positions(piece_counts)
    ends = ((doc_lengths - 1) % capacity + 1)[doc_indices] + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": binary_array(token_ids, lengths_to_offsets(lengths)),
    }
    return pa.record_batch(columns)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Requires ``doc_id``, ``piece`` and ``length`` columns. Other columns are passed through, so drop
    ``ids`` first if only the packing plan is needed. Existing ``sequence_id`` and ``offset``
    columns are replaced. Duplicate rows are packed as separate pieces, and pieces of equal length
    are assigned in ``doc_id``, ``piece`` order. The job fails if a length is null, less than 1 or
    greater than ``capacity``.
    """
    materialized_df = materialize(pieces.drop(*_PLACEMENT))
    n_pools = materialized_df.count() // pool_pieces + 1
    # File name and row index form a key that distinguishes duplicates and is stable across retries.
    metadata = materialized_df.metadataColumn("_metadata")
    keyed_df = materialized_df.select(
        xxhash64(metadata["file_name"]), metadata["row_index"], struct("*")
    )
    keyed_df = keyed_df.toDF(*_ADDRESS, "row")
    pool_id = pmod(xxhash64("row.doc_id", "row.piece", "row_no"), n_pools).cast("int")
    lengths_df = keyed_df.select(
        pool_id.alias("pool"), *_ADDRESS, "row.doc_id", "row.piece", "row.length"
    )

    def pack_pool(key: tuple[pa.Scalar, ...], pool_table: pa.Table) -> pa.Table:
        pool_table = pool_table.sort_by(
            [("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_indices, offsets = best_two_fit(
            pool_table["length"].fill_null(0).to_numpy(), capacity
        )
        columns = [
            *pool_table.select(_ADDRESS).columns,
            sequence_indices * n_pools + key[0].as_py(),
            offsets,
        ]
        return pa.table(columns, _ADDRESS + _PLACEMENT)

    pools = lengths_df.repartitionById(
        min(n_pools, get_shuffle_partitions(lengths_df)), "pool"
    ).groupBy("pool")
    plan_df = pools.applyInArrow(
        pack_pool, ", ".join(f"{name} long" for name in _ADDRESS + _PLACEMENT)
    )
    return keyed_df.join(plan_df.hint("merge"), _ADDRESS).select("row.*", *_PLACEMENT)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool and return each piece's zero-based sequence index and offset."""
    if np.any((lengths < 1) | (lengths > capacity)):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    histogram = _LengthHistogram(lengths, capacity)
    slots, sequence_index = [], 0
    while histogram.lengths:
        selected, free_space = [], capacity
        while length := histogram.largest(free_space):
            selected.append(histogram.take(length))
            free_space -= length
        if free_space and (
            pair := histogram.best_pair(selected[-1], selected[-1] + free_space)
        ):
            histogram.put_back(selected.pop())
            selected += map(histogram.take, pair)
        slots += zip(
            selected, [sequence_index] * len(selected), lengths_to_offsets(selected)
        )
        sequence_index += 1

    # Pieces of equal length are interchangeable, so slot assignment is deferred until the end.
    placements = np.empty((len(lengths), 3), np.int64)
    placements[np.argsort(lengths, kind="stable")] = np.reshape(sorted(slots), (-1, 3))
    return placements[:, 1], placements[:, 2]


class _LengthHistogram:
    """Counts of unpacked pieces by length."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self.lengths = np.flatnonzero(self._counts).tolist()

    def largest(self, limit: int) -> int:
        """Return the largest available length that is at most ``limit``, or 0 if there is none."""
        index = bisect_right(self.lengths, limit)
        return self.lengths[index - 1] if index else 0

    def best_pair(self, lower_bound: int, limit: int) -> tuple[int, int] | None:
        """Return the two piece lengths with the largest sum in ``(lower_bound, limit]``, or None.

        Ties go to the most balanced pair, which keeps small pieces available to fill later gaps.
        """
        available = np.flatnonzero(self._counts[:limit])
        smaller = available[2 * available <= limit][::-1]
        larger = available[np.searchsorted(available, limit - smaller, "right") - 1]
        sums = np.where(
            (larger > smaller) | (self._counts[smaller] > 1), smaller + larger, 0
        )
        if sums.max(initial=0) <= lower_bound:
            return None
        return int(larger[sums.argmax()]), int(smaller[sums.argmax()])

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            self.lengths.remove(length)
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence. The input must include the ``ids`` column.

    Returns ``sequence_id``, ``ids`` (same binary format as the pieces), and the ``doc_ids`` and
    ``lengths`` of the pieces in offset order, which a trainer uses to build the attention mask.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
