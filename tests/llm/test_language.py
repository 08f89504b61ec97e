"""Test language identification against brute-force segmentation and on held-out data."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from tallyplane.llm import language, lattice, queries
from tallyplane.llm.language import LanguageModel
from tallyplane.llm.lattice import PieceTrie
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

PIECES = [
    b"ab",
    b"aba",
    b"bab",
    b"bb",
    b"abbab",
    b" a",
    *(bytes([byte]) for byte in range(256)),
]
LANGUAGES = sorted(SYLLABLES)


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def random_log_probs(n_models):
    return np.log(np.random.RandomState(0).dirichlet(np.ones(len(PIECES)), n_models).T)


class LoggingTrie(PieceTrie):
    """A trie that logs each word it segments to a file, to track calls across processes."""

    def __init__(self, log_path):
        super().__init__(PIECES)
        self.log = log_path

    def lattices(self, words):
        with self.log.open("a") as log_file:
            log_file.write("".join(words.to_pylist()))
        return super().lattices(words)

    def times_cut(self, word):
        return self.log.read_text().split().count(word)


@pytest.fixture(scope="module")
def model(spark):
    langs = [*LANGUAGES * 20, None, "xx", "en"]
    texts = [
        *(generate_text(seed, 80, lang) for seed, lang in enumerate(langs[:-3])),
        "no label",
        "12",
        None,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts, langs=langs))
    return LanguageModel.fit(docs_df, queries.load_language_vocabulary())


def test_likelihoods_and_expected_counts_match_brute_force(monkeypatch):
    monkeypatch.setattr(lattice, "_BYTES_PER_LATTICE", 40)
    rng = random.Random(0)
    log_probs = random_log_probs(2)
    words = [bytes(rng.choices(b"ab", k=length)) for length in [*range(1, 13)] * 3]
    weights = np.arange(1.0, len(words) + 1)
    expected_counts = np.zeros(len(PIECES))
    counts = np.zeros(len(PIECES))
    for rows, batch_lattice in PieceTrie(PIECES).lattices(pa.array(words)):
        counts += batch_lattice.expected_counts(log_probs[:, 0], weights[rows])
        for word, weight, log_likelihood in zip(
            words[rows], weights[rows], batch_lattice.log_likelihoods(log_probs)
        ):
            paths = [
                (path, np.exp(log_probs[path].sum(axis=0)))
                for path in enumerate_segmentations(word)
            ]
            total = sum(prob for _, prob in paths)
            assert log_likelihood == pytest.approx(np.log(total))
            for path, prob in paths:
                np.add.at(expected_counts, path, weight * prob[0] / total[0])
    assert counts == pytest.approx(expected_counts)


@pytest.mark.parametrize("memo_bytes", [0, 1 << 20])
def test_score_is_posterior_of_full_text(monkeypatch, memo_bytes):
    monkeypatch.setattr(language, "_MEMO_BYTES", memo_bytes)
    log_probs = random_log_probs(2)
    priors = np.array([0.3, 0.7])
    scorer = language._LanguageScorer(PieceTrie(PIECES), ["x", "y"], priors, log_probs)
    for text, normalized in [("Abab, 12 BB-a", b" abab bb a"), ("a\nba a", b" a ba a")]:
        joint = priors * sum(
            np.exp(log_probs[path].sum(axis=0))
            for path in enumerate_segmentations(normalized)
        )
        [prediction] = scorer(pa.array([text])).to_pylist()
        assert prediction["lang_pred"] == "xy"[joint.argmax()]
        assert prediction["score"] == pytest.approx(joint.max() / joint.sum())


def test_long_and_unlikely_words_do_not_underflow():
    # No piece spans a "z", so each repeat adds the same log-likelihood and the same counts.
    log_probs = random_log_probs(2)
    unit = b"abbabz"
    repeats = np.array([1, 400, 3, 21, 22, 12, 1])
    log_probs[PIECES.index(b"z"), 1] = -60
    paths = [
        (path, np.exp(log_probs[path].sum(axis=0)))
        for path in enumerate_segmentations(unit)
    ]
    total = sum(prob for _, prob in paths)
    counts = np.zeros_like(log_probs)
    for path, prob in paths:
        np.add.at(counts, path, repeats.sum() * prob / total)
    [(_, batch_lattice)] = PieceTrie(PIECES).lattices(
        pa.array([unit * int(n) for n in repeats])
    )
    assert batch_lattice.log_likelihoods(log_probs) == pytest.approx(
        np.outer(repeats, np.log(total)), 1e-12
    )
    for lang_log_probs, expected in zip(log_probs.T, counts.T):
        assert batch_lattice.expected_counts(
            lang_log_probs, np.ones(len(repeats))
        ) == pytest.approx(expected)


def test_words_are_lowercased_runs_of_letters(monkeypatch):
    monkeypatch.setattr(language, "_PENDING_COUNTS", 100)
    # Random strings of ASCII and non-ASCII letters, combining marks, digits and punctuation.
    rng = random.Random(0)
    alphabet = "aZ@[`{ \n\x001ÉßİЖ語\u0301—\u00a0😀"
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=n % 30)) for n in range(300)),
    ]
    table = pa.table({"lang": ["x"] * len(texts), "text": texts})
    word_counts = Counter()
    for batch in language._count_words(table.to_batches(4)):
        for row in batch.to_pylist():
            word_counts[row["word"]] += row["n"]
    lowercased = "".join(char.lower()[0] for char in " ".join(filter(None, texts)))
    runs = regex.findall(r"[\pL\pM]+", lowercased)
    assert word_counts == Counter(
        f" {run}" for run in runs if regex.search(r"\pL", run)
    )


@pytest.mark.parametrize("memo_bytes", [0, 500, 1 << 20])
def test_cache_returns_correct_value_for_each_run(monkeypatch, memo_bytes):
    monkeypatch.setattr(language, "_MEMO_BYTES", memo_bytes)
    runs = [f" {'a' * length}{suffix}" for length in range(30) for suffix in "abé"]
    cache = language._RunScoreCache(1)
    rng = random.Random(0)

    def lookup_indices(keys):
        return np.reshape([runs.index(run) for run in keys.to_pylist()], (-1, 1))

    for _ in range(40):
        keys = pa.array(rng.sample(runs, 30))
        assert cache.get(keys, lookup_indices).tolist() == lookup_indices(keys).tolist()


def test_full_cache_still_admits_frequent_word(monkeypatch, tmp_path):
    monkeypatch.setattr(language, "_MEMO_BYTES", 2000)
    trie = LoggingTrie(tmp_path / "words")
    scorer = language._LanguageScorer(
        trie, ["x", "y"], np.array([0.5, 0.5]), random_log_probs(2)
    )
    scorer(pa.array([generate_text(0, 2000)]))
    for _ in range(10):
        scorer(pa.array(["abab"]))
    assert trie.times_cut("abab") == 1


def test_cache_is_reused_across_tasks(spark, tmp_path):
    trie = LoggingTrie(tmp_path / "words")
    n_tasks = 8 * spark.sparkContext.defaultParallelism
    logging_model = LanguageModel(trie, "xy", np.array([0.5, 0.5]), random_log_probs(2))
    docs_df = spark.range(n_tasks, numPartitions=n_tasks).selectExpr(
        "id doc_id", "'abab' text"
    )
    rows = logging_model.predict(docs_df).collect()
    assert len(rows) == n_tasks and len({row[1:] for row in rows}) == 1
    assert 0 < trie.times_cut("abab") < n_tasks


def test_tie_resolves_to_first_language(spark):
    tied_model = LanguageModel(
        PieceTrie(PIECES), "xy", np.array([0.5, 0.5]), random_log_probs(1)[:, [0, 0]]
    )
    docs_df = make_documents_df(spark, ["ab"] * 3, ids=[1, 1, None])
    assert_same_rows(tied_model.predict(docs_df), [(i, "x", 0.5) for i in (1, 1, None)])
    assert tied_model.filter(docs_df).isEmpty()


def test_predict_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    assert model.languages == LANGUAGES
    mostly_french = (
        f"{generate_text(0, 100_000, 'de')} {generate_text(0, 300_000, 'fr')}"
    )
    texts = [*EDGE_CASE_TEXTS, "́́", "sch" * 10_000, mostly_french]
    rows = collect_by_id(
        model.predict(with_conflicting_columns(make_documents_df(spark, texts)))
    )
    for doc_id, text in enumerate(texts):
        if any(map(str.isalpha, text or "")):
            assert (
                rows[doc_id].lang_pred in LANGUAGES and 1 / 3 <= rows[doc_id].score <= 1
            )
        else:
            assert rows[doc_id][1:] == ("und", 0)
    assert [rows[len(texts) - offset].lang_pred for offset in (2, 1)] == ["de", "fr"]


def test_filter_preserves_columns_and_ignores_existing_labels(spark, model):
    texts = [*(generate_text(99, 10, lang).upper() for lang in LANGUAGES), None, "42"]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, langs=["fr"] * len(texts))
    )
    assert_same_rows(model.filter(docs_df), docs_df.filter("doc_id < 3").collect())
    assert_same_rows(
        model.filter(docs_df, ["de", "und"], 0), docs_df.filter("doc_id = 0").collect()
    )


def test_model_fit_without_labels_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(make_documents_df(spark, []), PIECES)
    assert_same_rows(
        empty_model.predict(make_documents_df(spark, ["text"])), [(0, "und", 0)]
    )
    assert empty_model.predict(make_documents_df(spark, [])).collect() == []
    assert empty_model.filter(make_documents_df(spark, ["text"])).collect() == []


def test_fit_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 256"):
        LanguageModel.fit(
            make_documents_df(spark, ["a"] * 300, langs=list(map(str, range(300)))),
            PIECES,
        )


def test_held_out_accuracy(spark, sample_dir):
    rows = collect_by_id(queries.predicted_languages(spark, sample_dir))
    is_correct = []
    for doc in read_rows(sample_dir, "documents"):
        row = rows[doc["doc_id"]]
        assert row.held_out == (zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
        is_correct += [row.lang_pred == doc["lang"]] * row.held_out
    assert sum(is_correct) >= math.ceil(0.98 * len(is_correct)) > 0
