"""Numeric features for text classification: shape statistics and a hashed bag of words."""

from __future__ import annotations

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyplane.functions.matrices import splitmix64_mix
from tallyplane.llm.batches import flatten_bytes, lengths_to_run_ids
from tallyplane.llm.words import ALL_STOP_WORDS, Words

WORD_BUCKETS = 256
# Character classes whose relative frequencies are features. The last matching class takes priority.
_CHAR_CLASSES = (ascii_uppercase, digits, punctuation, ".", ",", "!?", "\n")
N_SHAPE_FEATURES = len(_CHAR_CLASSES) + 6
N_FEATURES = N_SHAPE_FEATURES + WORD_BUCKETS


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text.

    Each row has ``N_SHAPE_FEATURES`` shape features, followed by the square root of each word
    bucket's relative frequency.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    text_indices = words.owners
    n_words = np.bincount(text_indices, minlength=len(texts))

    def rate_per_word(match_text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(match_text_indices, minlength=len(texts)) / np.maximum(
            n_words, 1
        )

    data, offsets = flatten_bytes(texts)
    byte_to_class = np.full(256, len(_CHAR_CLASSES))
    for class_id, characters in enumerate(_CHAR_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    stop_words = pa.array(sorted(ALL_STOP_WORDS), words.vocabulary.type)
    is_stop_word = pc.is_in(words.vocabulary, stop_words).to_numpy(zero_copy_only=False)
    bigram_ends = np.flatnonzero(text_indices[1:] == text_indices[:-1]) + 1
    bigrams = splitmix64_mix(hashes[bigram_ends - 1]) + hashes[bigram_ends]
    byte_text_indices = lengths_to_run_ids(np.diff(offsets))
    buckets = (hashes % WORD_BUCKETS).astype(np.int64)
    columns = [
        _relative_frequencies(
            byte_text_indices, byte_to_class[data], len(texts), len(_CHAR_CLASSES) + 1
        )[:, :-1],
        np.log1p(n_words),
        np.log1p(np.diff(offsets) / np.maximum(n_words, 1)),
        rate_per_word(text_indices[is_stop_word[words.codes]]),
        rate_per_word(
            text_indices[bigram_ends[hashes[bigram_ends] == hashes[bigram_ends - 1]]]
        ),
        rate_per_word(_find_repeat_text_indices(text_indices, hashes)),
        rate_per_word(_find_repeat_text_indices(text_indices[bigram_ends], bigrams)),
        np.sqrt(_relative_frequencies(text_indices, buckets, len(texts), WORD_BUCKETS)),
    ]
    return np.column_stack(columns).astype(np.float32)


def _relative_frequencies(
    text_indices: np.ndarray, bins: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    counts = np.bincount(
        text_indices * n_bins + bins, minlength=n_texts * n_bins
    ).reshape(n_texts, -1)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _find_repeat_text_indices(
    text_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the text index of each item already seen in its text, comparing 40 hash bits."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).astype(np.int64))
    return keys[1:][keys[1:] == keys[:-1]] >> 40
