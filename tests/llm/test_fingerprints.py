"""Tests for prefix hashing, validated against direct string comparison."""

import random
from os.path import commonprefix

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyplane.llm import fingerprints
from tallyplane.llm.fingerprints import (
    PowerTable,
    PrefixHashes,
    longest_common_extensions,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    spans_equal,
)
from tallyplane.workspace import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TEXT_STRATEGY = st.text("ab\x00😀", max_size=200)


def print_of(text):
    return PrefixHashes(text or "", PowerTable()).fingerprint()


def test_longest_common_extensions_match_brute_force(spark):
    rng, rows, expected = random.Random(0), [], []
    for row_id in range(30):
        left = "".join(rng.choices("a😀", [9, 1], k=row_id * 10))
        right = left[row_id:] + "b" + left
        starts = [
            [rng.randint(0, len(text)) for _ in range(20)] for text in (left, right)
        ]
        starts[0][0], starts[1][0] = row_id, 0
        rows.append((row_id, left, right, *starts))
        expected.append(
            (
                row_id,
                [len(commonprefix([left[a:], right[b:]])) for a, b in zip(*starts)],
            )
        )
    rows += [
        (30, None, "a", [0, 1, -1, None], [0, 0, 0, 0]),
        (31, "a", "a", None, None),
    ]
    expected += [(30, [0, None, None, None]), (31, [])]
    df = create_local_df(
        spark, rows, "id int, a string, b string, i array<int>, j array<int>"
    )
    assert_same_rows(
        df.select("id", longest_common_extensions("a", "b", "i", "j")), expected
    )


def test_span_equality(spark):
    text = "abracadabra"
    spans = [(a, b, n) for a in range(12) for b in range(12) for n in range(6)]
    df = create_local_df(spark, spans, "a int, b int, n int")
    is_equal = spans_equal(lit(text), lit(text), *map(col, "abn"))
    expected = [
        (a, b, n, max(a, b) + n <= 11 and text[a:][:n] == text[b:][:n])
        for a, b, n in spans
    ]
    assert_same_rows(df.select("*", is_equal), expected)


@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_similarity_is_common_prefix_and_suffix_ratio_rounded_down(
    prefix, left_middle, right_middle, suffix
):
    left = prefix + left_middle + suffix
    right = prefix + right_middle + suffix
    similarity = fingerprints._compute_similarity(print_of(left), print_of(right))
    assert similarity == fingerprints._compute_similarity(
        print_of(right), print_of(left)
    )
    assert (similarity == 1) == (left == right)
    if left != right:
        common_length = len(commonprefix([left, right])) + len(
            commonprefix([left[::-1], right[::-1]])
        )
        exact_ratio = min(common_length, len(left), len(right)) / max(
            len(left), len(right)
        )
        assert exact_ratio - 1 / 8 <= similarity <= exact_ratio


def test_thue_morse_strings_do_not_collide():
    # These strings collide under polynomial hashes modulo a power of two.
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    assert print_of(thue_morse) != print_of(thue_morse.translate({97: 98, 98: 97}))


def test_handles_edge_case_duplicate_and_long_texts(spark):
    long_text = generate_text(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "word",
        "\x00",
        "\x00\x00",
        long_text,
        f"{long_text[:500_000]}#{long_text[500_001:]}",
    ]
    ids = [None, 1, 1, *range(3, len(texts))]
    result_df = fingerprint_documents(
        with_conflicting_columns(make_documents_df(spark, texts, ids))
    )
    expected_fingerprints = list(map(print_of, texts))
    assert_same_rows(
        result_df,
        [
            (i, len(text or ""), fp)
            for i, text, fp in zip(ids, texts, expected_fingerprints)
        ],
    )
    assert len(set(expected_fingerprints)) == len({text or "" for text in texts})
    assert max(map(len, expected_fingerprints)) < 600
    assert 0.9 < fingerprints._compute_similarity(*expected_fingerprints[-2:]) < 1
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_fingerprint_similarity_on_columns(spark):
    rows = [(0, "abcd", "abcx"), (1, None, ""), (2, "", "a")]
    df = create_local_df(spark, rows, "id int, a string, b string")
    null_similarity = fingerprint_similarity(fingerprint("a"), lit(None).cast("string"))
    result_df = df.select(
        "id",
        fingerprint_similarity(fingerprint("a"), fingerprint("b")),
        null_similarity,
    )
    assert_same_rows(result_df, [(0, 0.75, None), (1, 1.0, None), (2, 0.0, None)])
