"""Language identification with unigram language models, marginalized over segmentations.

Each language is a probability distribution over the subword pieces of a fixed, shared vocabulary.
The likelihood of a text is the sum, over all segmentations, of the product of the piece
probabilities. Pieces never cross word boundaries, so the sum factorizes over words and each
distinct word is scored once. A word is a lowercased run of letters prefixed with a space.

Training counts the words of all labelled texts in a single pass, then runs expectation maximisation
(EM) on the word counts (Kudo, 2018). Only piece counts, at most one per language and piece, are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyplane.functions.fields import bind_once
from tallyplane.llm.batches import (
    binary_array,
    byte_lengths,
    flatten_bytes,
    slice_by_text_size,
    text_udf,
)
from tallyplane.llm.lattice import PieceTrie
from tallyplane.workspace import ScratchSpace

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCORE = 0.65
_SMOOTHING = 0.01
_MEMO_BYTES = 32 << 20
_MAX_CREDIT = 15
_KEY_BYTES = 24
_KEY_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_PENDING_COUNTS = 500_000
_SPACE = ord(" ")
# Lowercases ASCII letters and maps all other ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
).lower()


class LanguageModel:
    """Language classifier holding piece log probabilities (one column per language) and priors."""

    def __init__(
        self,
        trie: PieceTrie,
        languages: Sequence[str],
        priors: np.ndarray,
        log_probs: np.ndarray,
    ):
        self.trie, self.languages = trie, list(languages)
        self.priors, self.log_probs = priors, log_probs

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pieces: Sequence[bytes],
        text_col: str = "text",
        lang_col: str = "lang",
        iterations: int = 3,
    ) -> LanguageModel:
        """Train on all rows with a non-null language. Duplicate rows are counted each time.

        Languages whose texts contain no letters are excluded. More than ``MAX_LANGUAGES`` distinct
        labels raise an error, because the model is broadcast.
        """
        if iterations < 1:
            raise ValueError("Training needs at least one iteration")
        labelled_df = (
            docs.select(lang_col, text_col)
            .toDF("lang", "text")
            .filter("lang IS NOT NULL")
        )
        docs_per_lang = dict(
            labelled_df.groupBy("lang").count().orderBy("lang").head(MAX_LANGUAGES + 1)
        )
        if len(docs_per_lang) > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")

        trie = PieceTrie(pieces)
        languages = list(docs_per_lang)
        piece_counts = np.zeros((trie.size, len(languages)))
        with ScratchSpace() as scratch:
            partial_counts = labelled_df.mapInArrow(
                _count_words, "lang string, word string, n long"
            )
            word_counts = scratch.store(
                partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
            )
            for _ in range(iterations):
                piece_counts = _compute_expected_counts(
                    word_counts, trie, languages, _log_probs(piece_counts)
                )
        trained_indices = np.flatnonzero(piece_counts.any(axis=0))
        doc_counts = np.array(list(docs_per_lang.values()), float)[trained_indices]
        trained_languages = [languages[i] for i in trained_indices]
        return cls(
            trie,
            trained_languages,
            doc_counts / doc_counts.sum(),
            _log_probs(piece_counts[:, trained_indices]),
        )

    def predict(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, most likely language ``lang_pred`` and its probability ``score``.

        A text that is null or contains no letters gets ``und`` with a score of 0, as does every
        text if the model has no languages. Ties go to the language that sorts first. Texts are
        never truncated, and rows are scored independently of their ids. No other column is read.
        """
        scored_df = docs.select(id_col, self.identify(text_col)).toDF("id", "guess")
        return scored_df.select(col("id").alias(id_col), "guess.*")

    def filter(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = MIN_SCORE,
        text_col: str = "text",
    ) -> DataFrame:
        """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

        All columns are preserved. ``languages`` defaults to every language in the model. Rows
        predicted as ``und`` are always dropped.
        """
        allowed_languages = sorted(
            {*(self.languages if languages is None else languages)} - {UNDETERMINED}
        )

        def is_accepted(prediction: Column) -> Column:
            return prediction["lang_pred"].isin(allowed_languages) & (
                prediction["score"] >= min_score
            )

        return docs.filter(bind_once(self.identify(text_col), is_accepted))

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the text's ``lang_pred`` and ``score``."""
        scorer = _LanguageScorer(self.trie, self.languages, self.priors, self.log_probs)
        # Each worker loads a broadcast once, so all of its tasks share the scorer's cache.
        broadcast_scorer = SparkSession.active().sparkContext.broadcast(scorer)
        return text_udf(
            lambda: broadcast_scorer.value, "lang_pred string, score double"
        )(text)


def _extract_letter_runs(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the runs of ASCII letters and non-ASCII characters, and each text's run offsets.

    Each run is prefixed with a space and its ASCII letters are lowercased, so most runs are already
    normalized words.
    """
    data, offsets = flatten_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    keep_mask = data != _SPACE
    run_starts = np.flatnonzero(keep_mask[1:] & ~keep_mask[:-1])
    keep_mask[run_starts] = True
    data = data[keep_mask]
    runs = binary_array(data, np.append(np.flatnonzero(data == _SPACE), len(data)))
    return runs.view(pa.string()).dictionary_encode(), np.searchsorted(
        run_starts, offsets
    )


def _words(runs: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split runs into words, returning the words and the index of each word's source run."""
    is_ascii = pc.string_is_ascii(runs).to_numpy(zero_copy_only=False)
    ascii_indices = np.flatnonzero(is_ascii)
    non_ascii_indices = np.flatnonzero(~is_ascii)
    lowercased = pc.utf8_lower(pc.ascii_ltrim_whitespace(runs.take(non_ascii_indices)))
    tokens = pc.split_pattern_regex(lowercased, r"[^\pL\pM]+")
    has_letter = pc.match_substring_regex(tokens.flatten(), r"\pL")
    words = pc.binary_replace_slice(tokens.flatten().filter(has_letter), 0, 0, " ")
    run_indices = non_ascii_indices[
        pc.list_parent_indices(tokens).filter(has_letter).to_numpy()
    ]
    return pa.concat_arrays([runs.take(ascii_indices), words]), np.concatenate(
        [ascii_indices, run_indices]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words per language, pre-aggregating within the task using a bounded buffer."""

    def aggregate_counts(
        buffer: dict[pa.Scalar, list[pa.Table]],
    ) -> Iterator[pa.RecordBatch]:
        for language, tables in buffer.items():
            counts = pa.concat_tables(tables)
            runs = counts["run"].combine_chunks().dictionary_encode()
            run_counts = np.bincount(
                runs.indices.to_numpy(), counts["n"].to_numpy()
            ).astype(np.int64)
            words, run_indices = _words(runs.dictionary)
            columns = [pa.repeat(language, len(words)), words, run_counts[run_indices]]
            yield from pa.table(columns, ["lang", "word", "n"]).to_batches(10_000)

    buffer, buffer_size = {}, 0
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language)).drop_null()
            for row_slice in slice_by_text_size(texts):
                runs, _ = _extract_letter_runs(texts[row_slice])
                run_counts = np.bincount(runs.indices.to_numpy())
                buffer.setdefault(language, []).append(
                    pa.table({"run": runs.dictionary, "n": run_counts})
                )
                buffer_size += len(run_counts)
                if buffer_size > _PENDING_COUNTS:
                    yield from aggregate_counts(buffer)
                    buffer, buffer_size = {}, 0
    yield from aggregate_counts(buffer)


def _compute_expected_counts(
    word_counts: DataFrame, trie: PieceTrie, languages: list[str], log_probs: np.ndarray
) -> np.ndarray:
    """Run one E-step: compute the expected count of each piece per language under the model."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast((trie, log_probs))

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, log_probs = broadcast_model.value
        counts = np.zeros_like(log_probs)
        for batch in batches:
            for language in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                lang_index = languages.index(language.as_py())
                frequencies = lang_batch["n"].to_numpy()
                for row_slice, lattice in trie.lattices(lang_batch["word"]):
                    counts[:, lang_index] += lattice.expected_counts(
                        log_probs[:, lang_index], frequencies[row_slice]
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.flat[flat_indices]})

    partial_counts = word_counts.mapInArrow(count_pieces, "cell long, n double")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    broadcast_model.destroy()
    counts = np.zeros_like(log_probs)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _log_probs(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _SMOOTHING
    return np.log(smoothed / smoothed.sum(axis=0))


class _RunScoreCache:
    """Fixed-size, direct-mapped cache of score vectors for recently seen runs.

    Each run hashes to a single slot. An entry gains a credit on a hit and loses one on a
    conflicting miss, which evicts it if it has no credits left. Slots store the full key, so hash
    collisions affect only performance. Runs longer than ``_KEY_BYTES`` are not cached.
    """

    def __init__(self, width: int):
        n_slots = max(1, _MEMO_BYTES // (_KEY_BYTES + 8 * width + 1))
        self._keys = np.zeros((n_slots, len(_KEY_HASH_MULTIPLIERS)), np.uint64)
        self._values = np.zeros((n_slots, width))
        self._credits = np.zeros(n_slots, np.int8)

    def get(
        self, runs: pa.Array, compute: Callable[[pa.Array], np.ndarray]
    ) -> np.ndarray:
        """Return the score vector of each run, passing only cache misses to ``compute``."""
        prefixes = pc.binary_slice(
            pc.ascii_rpad(runs, _KEY_BYTES).view(pa.binary()), 0, _KEY_BYTES
        )
        keys = (
            flatten_bytes(prefixes)[0]
            .view(np.uint64)
            .reshape(-1, len(_KEY_HASH_MULTIPLIERS))
        )
        slots = (((keys @ _KEY_HASH_MULTIPLIERS) >> 32) * len(self._keys) >> 32).astype(
            np.int64
        )
        is_cacheable = byte_lengths(runs) <= _KEY_BYTES
        key_matches = self._keys.take(slots, axis=0) == keys
        is_hit = np.all([is_cacheable, *key_matches.T], axis=0)
        values = self._values.take(slots, axis=0)
        misses = np.flatnonzero(~is_hit)
        values[misses] = compute(runs.take(misses))

        hit_slots = slots[is_hit]
        misses = misses[is_cacheable[misses]]
        self._credits[hit_slots] = np.minimum(self._credits[hit_slots] + 1, _MAX_CREDIT)
        miss_slots, first_indices = np.unique(slots[misses], return_index=True)
        credits = self._credits[miss_slots]
        self._credits[miss_slots] = np.maximum(credits - 1, 0)
        evicted_slots = miss_slots[credits == 0]
        insert_indices = misses[first_indices[credits == 0]]
        self._keys[evicted_slots], self._values[evicted_slots] = (
            keys[insert_indices],
            values[insert_indices],
        )
        return values


class _LanguageScorer:
    """Scores texts by language, caching the log likelihoods of recently seen runs."""

    def __init__(
        self,
        trie: PieceTrie,
        languages: list[str],
        priors: np.ndarray,
        log_probs: np.ndarray,
    ):
        self._trie = trie
        self._priors = priors
        self._log_probs = np.ascontiguousarray(log_probs)
        self._labels = pa.array([*languages, UNDETERMINED])

    @cached_property
    def _memo(self) -> _RunScoreCache:
        """Create the cache lazily so that it is not serialized with the broadcast."""
        return _RunScoreCache(len(self._priors))

    def __call__(self, texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(self._priors))
        scores = np.zeros(len(texts))
        if len(self._priors):
            runs, offsets = _extract_letter_runs(texts)
            codes = runs.indices.to_numpy().astype(np.int64)
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            run_scores = self._memo.get(runs.dictionary, self._run_likelihoods).T
            log_likelihoods = [
                np.add.reduceat(column.take(codes), offsets[nonempty_rows])
                for column in run_scores
            ]
            # Only a text without words has a log likelihood of 0.
            has_words = np.any(log_likelihoods, axis=0)
            log_joint = np.transpose(log_likelihoods)[has_words] + np.log(self._priors)
            scored_rows = nonempty_rows[has_words]
            label_indices[scored_rows] = log_joint.argmax(axis=1)
            scores[scored_rows] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [self._labels.take(label_indices), scores], ["lang_pred", "score"]
        )

    def _run_likelihoods(self, runs: pa.Array) -> np.ndarray:
        words, run_indices = _words(runs)
        log_likelihoods = np.empty((len(words), len(self._priors)))
        for row_slice, lattice in self._trie.lattices(words):
            log_likelihoods[row_slice] = lattice.log_likelihoods(self._log_probs)
        return np.transpose(
            [
                np.bincount(run_indices, column, len(runs))
                for column in log_likelihoods.T
            ]
        )
