"""Tokenize and dictionary-encode batches of text so each distinct word is processed only once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The most frequent function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from "
    "have not or an but you we they i",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "auch es an aus",
    "fr": "de la le et les des en un du une que est pour qui dans par au sur pas avec il ne ce à",
    "es": "de la que el en y los se del las un por no con una su para es al lo a como más",
    "it": "di e il la che in a per un è del non una con le della",
    "pt": "de a o que e do da em um para é com não uma os no",
    "nl": "de van het een en in is dat op te zijn voor met niet",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())


class Words(NamedTuple):
    """Dictionary-encoded tokens of a batch of texts, in their original order.

    Token ``i`` is ``vocabulary[codes[i]]`` and comes from input row ``owners[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split each text on ASCII whitespace and dictionary-encode the tokens."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, token_lists: pa.Array) -> Words:
        """Flatten and dictionary-encode token lists, dropping empty strings."""
        tokens = token_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        row_indices = pc.list_parent_indices(token_lists).filter(is_non_empty)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each token, stable across processes."""
        unique_tokens = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
        )[self.codes]
