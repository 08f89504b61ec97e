"""Test the quality rules against a pure-Python reference implementation."""

import random
from collections import Counter

from tallyplane.llm import queries
from tallyplane.llm.quality_rules import (
    COUNT_SIGNALS,
    Rule,
    apply_rules,
    filter_by_rules,
)
from tests.helpers import assert_same_rows, get_physical_plan, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def expected_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        position
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for position in range(i, i + 8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#é "], [6, 3, 2, 1], k=n))
        for n in range(90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        "x\nx \nx\n\n \n\n \nx\r\nx",
        generate_text(1, 60_000) * 2,
    ]
    result_df = apply_rules(with_conflicting_columns(make_documents_df(spark, texts)))
    expected = [(doc_id, *expected_counts(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(result_df.select("doc_id", *COUNT_SIGNALS), expected)


def test_each_rule_flags_only_its_target_defect(spark):
    clean_text = generate_text(2, 240)
    lines = clean_text.split("\n")
    # Each variant corrupts the clean text so that it fails exactly one rule.
    corrupted_texts = {
        "n_words": " ".join(clean_text.split()[:19]),
        "repeat_word_share": f"{clean_text} {' '.join(clean_text.split()[:80])}",
        "mean_word_length": f"{clean_text} {'x' * 2000}",
        "symbols_per_word": clean_text.replace("er", "er#"),
        "letter_share": " ".join([clean_text, *map(str, range(10**6, 10**6 + 250))]),
        "capital_share": " ".join(
            w if len(w) < 4 else w.upper() for w in clean_text.split(" ")
        ),
        "stop_word_share": " ".join(w for w in clean_text.split(" ") if len(w) > 3),
        "stutter_share": " ".join(f"{word} {word}" for word in clean_text.split()),
        "dup_line_share": "\nRead on\nShare\n".join(lines),
        "bullet_line_share": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_share": clean_text.replace(".", "..."),
    }
    rows = collect_by_id(
        apply_rules(make_documents_df(spark, [*corrupted_texts.values(), clean_text]))
    )
    assert [rows[i].failed_rules for i in sorted(rows)] == [
        [signal] for signal in corrupted_texts
    ] + [[]]
    assert [i for i, row in rows.items() if row.kept] == [len(corrupted_texts)]


def test_rule_threshold_is_inclusive(spark):
    def make_text(n_words):
        return " ".join(f"w{i % 15 if i < 30 else i}" for i in range(n_words))

    docs_df = make_documents_df(spark, [make_text(100), make_text(99)])
    result_df = apply_rules(docs_df, [Rule("repeat_word_share", highest=0.3)])
    assert_same_rows(
        result_df.select("n_repeat_words", "kept"), [(30, True), (30, False)]
    )
    assert filter_by_rules(docs_df, []).count() == 2


def test_filter_preserves_columns_duplicate_rows_and_null_ids(spark):
    clean_text = generate_text(3, 100)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [clean_text, clean_text, clean_text, None, ""], [1, 1, None, 2, 3]
        )
    )
    assert_same_rows(
        filter_by_rules(docs_df), [row for row in docs_df.collect() if row.text]
    )
    assert apply_rules(make_documents_df(spark, [])).collect() == []


def test_rule_verdicts_query(spark, sample_dir):
    result_df = queries.rule_verdicts(spark, sample_dir)
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    rows = collect_by_id(result_df)
    for doc in read_rows(sample_dir, "documents"):
        counts = expected_counts(doc["text"])
        row = rows[doc["doc_id"]]
        assert row[1:7] == (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
    labels = [
        label
        for label in read_rows(sample_dir, "labels")
        if not rows[label["doc_id"]][6]
    ]
    assert sum(rows[x["doc_id"]].kept == x["quality"] for x in labels) >= 0.99 * len(
        labels
    )
