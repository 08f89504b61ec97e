"""Test chunking and sequence packing: exact round trip and efficiency vs. first-fit decreasing."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyplane.llm import queries
from tallyplane.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from tallyplane.llm.vocabulary import resolve_tokenizer_path
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER = resolve_tokenizer_path(queries.TOKENIZER_FILE)


def expected_chunks(docs, capacity, tokenizer_path=TOKENIZER):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = range(
            (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
        )
        for chunk_index, end in enumerate(end_offsets):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def count_sequences(placements, capacity):
    """Count sequences in (sequence, offset, length) triples, asserting no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def first_fit_decreasing(lengths, capacity):
    remaining_capacity = np.full(len(lengths), capacity)
    for length in sorted(lengths, reverse=True):
        remaining_capacity[np.argmax(remaining_capacity >= length)] -= length
    return np.count_nonzero(remaining_capacity < capacity)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_splits_edge_case_and_long_texts_into_chunks(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(0, 50_000),
    ]
    tokenizer_path = resolve_tokenizer_path(name)
    chunks_df = tokenize_and_split(
        with_conflicting_columns(make_documents_df(spark, texts)),
        tokenizer_path,
        capacity=64,
    )
    assert_same_rows(
        chunks_df, list(expected_chunks(enumerate(texts), 64, tokenizer_path))
    )


def test_best_two_fit_swaps_smallest_chunk_for_tighter_pair():
    lengths = np.array([5, 4, 3, 3, 3, 2])
    sequence_ids, offsets = best_two_fit(lengths, 10)
    assert first_fit_decreasing(lengths, 10) == 3
    assert sequence_ids.tolist() == [0, 1, 0, 1, 1, 0]
    assert offsets.tolist() == [0, 0, 5, 4, 7, 8]


@given(st.lists(st.integers(1, 24), max_size=60))
def test_best_two_fit_packs_all_chunks(lengths):
    sequence_ids, offsets = best_two_fit(np.array(lengths, np.int64), 24)
    n_sequences = count_sequences(zip(sequence_ids, offsets, lengths), 24)
    assert n_sequences <= 2 * math.ceil(sum(lengths) / 24)


def test_best_two_fit_uses_fewer_sequences_than_first_fit_decreasing():
    lengths = np.random.RandomState(0).randint(400, 900, 3000)
    n_sequences = count_sequences(zip(*best_two_fit(lengths, 2048), lengths), 2048)
    assert n_sequences < 0.98 * first_fit_decreasing(lengths, 2048)


@pytest.mark.parametrize("length", [0, 11])
def test_best_two_fit_rejects_out_of_range_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        best_two_fit(np.array([3, length]), 10)


def test_packed_sequences_round_trip_document_tokens(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(150))]
    chunks_df = with_conflicting_columns(
        tokenize_and_split(make_documents_df(spark, texts), TOKENIZER, capacity=128)
    )
    packed_df = pack_pieces(chunks_df, capacity=128, pool_pieces=100)
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert count_sequences(placements, 128) == len(sequences)
    assert sorted(row[:5] for row in rows) == list(
        expected_chunks(enumerate(texts), 128)
    )
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert row.pool == "extra" and (row.doc_id, row.length) in zip(*sequence[2:])


def test_duplicate_rows_and_null_ids_are_packed_and_distributed_across_pools(spark):
    docs_df = make_documents_df(
        spark, ["same text"] * 600, ids=[7] * 400 + [None] * 200
    )
    rows = pack_pieces(
        tokenize_and_split(docs_df, TOKENIZER), pool_pieces=100
    ).collect()
    assert len(rows) == 600
    assert (
        count_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 2048) == 7
    )


def test_handles_empty_input(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_split(make_documents_df(spark, []), TOKENIZER))
        ).collect()
        == []
    )


def test_packing_plan_query(spark, sample_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks(docs, 2048)
    ]
    rows = queries.packing_plan(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    n_sequences = count_sequences(
        [(r.sequence_id, r.offset, r.length) for r in rows], 2048
    )
    assert n_sequences <= 1.005 * math.ceil(sum(row.length for row in rows) / 2048)
