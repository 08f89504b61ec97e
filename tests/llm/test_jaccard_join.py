"""Test the n-gram Jaccard join against a brute-force reference on sets of word tuples."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tallyplane.llm import crowded_buckets, jaccard_join, partenum, queries
from tallyplane.llm.components import connected_components
from tallyplane.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallyplane.llm.partenum import PartEnum
from tallyplane.llm.shingles import ShingleSets, fold_bitmaps
from tallyplane.operators import joins
from tallyplane.workspace import ScratchSpace, create_local_df
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def shingles(text, width):
    words = WORD.findall((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def expected_edges(sets, threshold):
    inverted_index, edges = defaultdict(list), {}
    for i, shingle_set in enumerate(sets):
        for j, overlap in Counter(
            j for shingle in shingle_set for j in inverted_index[shingle]
        ).items():
            similarity = Fraction(overlap, len(shingle_set) + len(sets[j]) - overlap)
            if similarity >= Fraction(str(threshold)):
                edges[j, i] = float(similarity)
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    return edges


def smallest_reachable(n_nodes, edges):
    labels = list(range(n_nodes))
    while unconverged_edges := [(i, j) for i, j in edges if labels[i] != labels[j]]:
        for i, j in unconverged_edges:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels


def expected_clusters(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    labels = smallest_reachable(len(sets), expected_edges(sets, threshold))
    return [(i, len(shingle_set), labels[i]) for i, shingle_set in enumerate(sets)]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        n_inserted = rng.randrange(2)
        words[position : position + rng.randrange(2)] = [
            f"w{rng.randrange(10**9)}"
        ] * n_inserted
    return " ".join(words)


def generate_near_duplicates(seed, word_counts, n_copies):
    """Generate edited copies of a text per word count, with similarities near the thresholds."""
    rng = random.Random(seed)
    texts = [
        apply_random_edits(
            generate_text(text_seed, n_words), rng, rng.randint(0, 1 + n_words // 25)
        )
        for text_seed, n_words in enumerate(word_counts)
        for _ in range(n_copies)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.85, 1.0])
@pytest.mark.parametrize("width", [1, 4])
def test_similar_sets_always_share_a_signature(threshold, width):
    texts = generate_near_duplicates(0, [*range(1, 70), 100, 129, 195, 290], 8)
    sets = ShingleSets.of(pa.array(texts), width)
    signatures, set_indices = PartEnum(threshold).signatures(sets, sets.hashes % 3 > 0)
    signatures_by_set = [set(signatures[set_indices == i]) for i in range(len(texts))]
    edges = expected_edges([shingles(text, width) for text in texts], threshold)
    assert edges and all(signatures_by_set[i] & signatures_by_set[j] for i, j in edges)


def test_sets_with_worst_case_differences_share_a_signature():
    rng = np.random.RandomState(0)
    scheme = PartEnum(0.8)
    for size in range(5, 400):
        hashes = np.sort(rng.randint(0, 2**64, size, np.uint64))
        removed_indices = np.linspace(0, size - 1, size // 5).astype(int)
        sets = ShingleSets(
            np.append(hashes, np.delete(hashes, removed_indices)),
            np.array([size, size - size // 5]),
        )
        signatures, set_indices = scheme.signatures(
            sets, np.ones(len(sets.hashes), bool)
        )
        assert set(signatures[set_indices == 0]) & set(signatures[set_indices == 1])


def test_bitmap_distance_is_lower_bound_on_symmetric_difference():
    texts = generate_near_duplicates(1, [3, 30, 34, 130, 6000], 4)
    sets = [shingles(t, 2) for t in texts]
    bitmaps = ShingleSets.of(pa.array(texts), 2).bitmaps()
    for i, j in np.ndindex(len(texts), len(texts)):
        left, right = fold_bitmaps(bitmaps.take([i, j]).to_pylist())
        assert np.bitwise_count(left ^ right).sum() <= len(sets[i] ^ sets[j])


def test_groups_edge_case_long_and_borderline_texts(spark):
    long_text = generate_text(0, 60_000)
    words = [f"w{i}" for i in range(23)]
    at_and_below_threshold = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "É",
        "é",
        "a b",
        "b a",
        *at_and_below_threshold,
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, random.Random(0), 500),
        *generate_near_duplicates(2, range(5, 200, 9), 4),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, texts)), 4, 0.85
    )
    assert_same_rows(groups_df, expected_clusters(texts, 4, 0.85))


def test_skewed_buckets_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(crowded_buckets, "TILE_ROWS", 16)
    monkeypatch.setattr(jaccard_join, "FIRST_QUOTA", 1)
    monkeypatch.setattr(partenum, "SHARD_SHINGLES", 2000)
    passage = generate_text(99, 100)
    texts = generate_near_duplicates(3, [60, 90], 50) + [
        f"{passage} {generate_text(i, 4 + i // 2)}" for i in range(50)
    ]
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts)),
        expected_clusters(texts, 5, 0.8),
    )


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(4, [8, 40, 150], 30)
    sets = [shingles(text, 5) for text in texts]
    canonical_ids = [sets.index(shingle_set) for shingle_set in sets]
    pairs_df, members_df = find_similar_pairs(make_documents_df(spark, texts))
    expected = expected_edges(sets, 0.8).items()
    assert_same_rows(
        pairs_df,
        [
            (i, j, s)
            for (i, j), s in expected
            if (canonical_ids[i], canonical_ids[j]) == (i, j)
        ],
    )
    assert_same_rows(
        members_df, [(i, j) for i, j in enumerate(canonical_ids) if i != j]
    )


def test_candidate_count_is_linear_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = jaccard_join._SimilarityJoin._verify

    def spy_verify(similarity_join, candidates_df):
        candidate_counts.append(candidates_df.distinct().count())
        return original_verify(similarity_join, candidates_df)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_verify", spy_verify)
    base_text = generate_text(-1, 120)
    duplicate_text = generate_text(-2, 120)
    passage = generate_text(-3, 60)
    texts = [f"{base_text} {i}" for i in range(2000)] + [duplicate_text] * 2000
    texts += [f"{passage} {generate_text(i + 9, 60)}" for i in range(2000)]
    groups_df = find_near_duplicate_groups(make_documents_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df, [(i, i if i >= 4000 else i // 2000 * 2000) for i in range(6000)]
    )
    assert sum(candidate_counts) < 2 * len(texts)


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((299, i) for i in range(200, 299)),
        (300, 300),
        (7, 7),
    ]
    with ScratchSpace() as scratch:
        components_df = connected_components(
            create_local_df(spark, edges, "a long, b long"), scratch
        )
        labels = enumerate(smallest_reachable(301, edges))
        assert_same_rows(
            components_df, [(i, label) for i, label in labels if i != label]
        )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(6, 100)
    other_text = generate_text(7, 100)
    rows = [
        (5, text),
        (-3, f"{text} more"),
        (8, other_text),
        (8, other_text),
        (None, text),
        (1, None),
        (2, None),
    ]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(make_documents_df(spark, texts, ids))
    assert_same_rows(
        drop_near_duplicates(docs_df),
        docs_df.filter("NOT doc_id <=> 5").distinct().collect(),
    )
    groups_df = find_near_duplicate_groups(docs_df).drop("n_shingles")
    assert_same_rows(groups_df, [(i, -3 if i == 5 else i) for i in ids])


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts)),
        expected_clusters(texts, 5, 0.8),
    )


def test_duplicate_groups_query(spark, sample_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")
    )
    groups = expected_clusters([text for _, text in docs], 4, 0.85)
    expected = [
        (docs[i][0], n_shingles, docs[label][0]) for i, n_shingles, label in groups
    ]
    assert_same_rows(queries.duplicate_groups(spark, sample_dir), expected)
