"""Test the set similarity nearest-neighbor search against a brute-force reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from math import sqrt

import pytest

from tallyplane.operators import joins, set_similarity
from tallyplane.operators.set_similarity import find_most_similar_sets
from tallyplane.plans import catalogue, catalogue_sql
from tallyplane.workspace import create_local_df
from tests.helpers import run_sql


def assert_finds_nearest_neighbors(result_df, memberships, threshold):
    items_by_set = defaultdict(set)
    sets_by_item = defaultdict(set)
    for set_id, item in memberships:
        items_by_set[set_id].add(item)
        sets_by_item[item].add(set_id)
    best_scores = {}
    for set_id, items in items_by_set.items():
        overlaps = Counter(
            other_id
            for item in items
            for other_id in sets_by_item[item]
            if other_id != set_id
        )
        scores = [
            count / sqrt(len(items) * len(items_by_set[other_id]))
            for other_id, count in overlaps.items()
        ]
        if max(scores, default=0) >= threshold:
            best_scores[set_id] = max(scores)

    rows = result_df.collect()
    assert len(rows) == len(best_scores)
    for set_id, neighbor_id, similarity in rows:
        left = items_by_set[set_id]
        right = items_by_set[neighbor_id]
        assert neighbor_id != set_id
        assert similarity == pytest.approx(best_scores[set_id])
        assert similarity == pytest.approx(
            len(left & right) / sqrt(len(left) * len(right))
        )


def generate_near_duplicate_sets():
    """Return (set ID, item) pairs for clusters of near-duplicate sets.

    Base sets vary in size and draw from a small vocabulary. Each variant drops or adds a few items.
    """
    rng, memberships = random.Random(0), []
    for cluster_id, size in enumerate([*range(1, 26), *range(1, 9), 60, 100, 108, 130]):
        base_items = rng.sample(range(3 * size + 4), size)
        for variant in range(5):
            retained_items = rng.sample(
                base_items, size - rng.randint(0, size // 5 + (size > 2))
            )
            added_items = rng.sample(range(2000), rng.randint(0, size // 8 + 1))
            memberships += [
                (5 * cluster_id + variant, item)
                for item in retained_items + added_items + retained_items[:1]
            ]
    return memberships


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_matches_brute_force_across_thresholds(spark, threshold):
    memberships = generate_near_duplicate_sets()
    df = create_local_df(spark, memberships, "owner int, item int")
    assert_finds_nearest_neighbors(
        find_most_similar_sets(df, "owner", "item", threshold), memberships, threshold
    )


def test_large_duplicate_and_near_duplicate_groups_without_broadcast_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    memberships = generate_near_duplicate_sets()
    memberships += [(1000 + set_id, item) for set_id in range(300) for item in range(5)]
    memberships += [
        (2000 + set_id, item)
        for set_id in range(300)
        for item in [*range(9), 9000 + set_id]
    ]
    df = create_local_df(spark, memberships, "owner int, item int")
    assert_finds_nearest_neighbors(
        find_most_similar_sets(df, "owner", "item", 0.85), memberships, 0.85
    )


@pytest.mark.parametrize("limit", [20, 105])
def test_handles_sets_exceeding_max_packed_items(spark, monkeypatch, limit):
    monkeypatch.setattr(set_similarity, "MAX_PACKED_ITEMS", limit)
    memberships = generate_near_duplicate_sets() + [
        (-1, item % 3000) for item in range(9000)
    ]
    df = create_local_df(spark, memberships, "owner int, item int")
    assert_finds_nearest_neighbors(
        find_most_similar_sets(df, "owner", "item", 0.85), memberships, 0.85
    )


def test_similarity_threshold_is_inclusive(spark):
    memberships = [
        (set_id, item + 3 * set_id) for set_id in (0, 1) for item in range(20)
    ]
    df = create_local_df(spark, memberships, "owner int, item int")
    result_df = find_most_similar_sets(df, "owner", "item", 0.85)
    assert sorted(result_df.collect()) == [(0, 1, 0.85), (1, 0, 0.85)]


def test_similar_artists(spark, data_dir):
    sql = f"SELECT mbid, tag FROM ({catalogue_sql.ARTIST_TAGS}) WHERE mbid <> ''"
    memberships, _ = run_sql(data_dir, sql)
    assert_finds_nearest_neighbors(
        catalogue.similar_artists(spark, data_dir), memberships, 0.85
    )


def test_scored_pair_count_scales_roughly_linearly_with_cluster_size(
    spark, monkeypatch
):
    pair_counts = []
    original_score = set_similarity._offers

    def score_spy(pairs_df, distinct_sets_df):
        pair_counts[-1] += pairs_df.count()
        return original_score(pairs_df, distinct_sets_df)

    monkeypatch.setattr(set_similarity, "_offers", score_spy)
    for n_sets in (500, 2000):
        extra_items = random.Random(1).sample(
            list(combinations(range(20, 90), 2)), n_sets
        )
        memberships = [
            (set_id, item)
            for set_id, extras in enumerate(extra_items)
            for item in (*range(20), *extras)
        ]
        pair_counts.append(0)
        result_df = find_most_similar_sets(
            create_local_df(spark, memberships, "owner int, item int"),
            "owner",
            "item",
            0.85,
        )
        assert [row.similarity for row in result_df.collect()] == pytest.approx(
            [21 / 22] * n_sets
        )
    assert pair_counts[1] < 5 * pair_counts[0] and pair_counts[1] < 40 * 2000
