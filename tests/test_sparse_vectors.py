"""Test sparse vector hashing (LSH) and similarity search against brute-force results."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.linalg import Vectors

from tallyplane.ml import SparseHyperplaneHasher
from tallyplane.plans import reviews
from tests.helpers import assert_same_rows, read_rows

NUM_FEATURES = 2**31 - 1


@pytest.fixture(scope="module")
def wide_rows(spark):
    entries = [
        {0: 3, NUM_FEATURES - 1: 4},
        {0: 4, NUM_FEATURES - 1: 3},
        {0: 3, 7: 1, NUM_FEATURES - 1: 4},
        {5: -9},
        {},
    ]
    rows = [
        (row_id, Vectors.sparse(NUM_FEATURES, values))
        for row_id, values in enumerate(entries)
    ]
    edge_case_rows = [
        (5, Vectors.dense(3, 0)),
        (6, None),
        (7, Vectors.sparse(NUM_FEATURES, {1: math.nan})),
    ]
    return spark.createDataFrame(rows + edge_case_rows, ["id", "features"])


def test_hash_collision_rate_matches_angle_and_hasher_round_trips(wide_rows, tmp_path):
    hasher = SparseHyperplaneHasher(
        numHashTables=100, bitsPerTable=50, handleInvalid="keep"
    )
    hasher.save(f"{tmp_path}/hasher")
    rows = sorted(
        SparseHyperplaneHasher.load(f"{tmp_path}/hasher").transform(wide_rows).collect()
    )
    assert rows[:6] == sorted(hasher.transform(wide_rows.repartition(2)).collect())[:6]
    collision_rate = np.mean(np.equal(rows[0].signature, rows[1].signature))
    assert collision_rate == pytest.approx(1 - math.acos(24 / 25) / math.pi, abs=0.015)
    assert (
        set(rows[4].signature) == {-1}
        and rows[6].signature is rows[7].signature is None
    )
    with pytest.raises(PySparkException, match="null or not finite"):
        SparseHyperplaneHasher().transform(wide_rows).collect()


def test_nearest_neighbors_and_similarity_join_use_exact_distances(wide_rows):
    hasher = SparseHyperplaneHasher(numHashTables=20, handleInvalid="skip")
    neighbors_df = hasher.approxNearestNeighbors(
        wide_rows, Vectors.sparse(NUM_FEATURES, {0: 3, NUM_FEATURES - 1: 4}), 4
    )
    assert_same_rows(
        neighbors_df.select("id", "distCol"),
        [(0, 0), (2, 1), (1, math.sqrt(2)), (5, 4)],
    )
    self_join_df = hasher.approxSimilarityJoin(wide_rows, wide_rows, 1.5)
    self_join_df = self_join_df.select("datasetA.id", "datasetB.id")
    assert_same_rows(
        self_join_df, [(0, 1), (1, 0), (0, 2), (2, 0), *((i, i) for i in range(6))]
    )
    filtered_join_df = hasher.approxSimilarityJoin(
        wide_rows.filter("id = 2"), wide_rows, 1.5
    )
    assert_same_rows(
        filtered_join_df.select("datasetB.id", "distCol"), [(0, 1), (2, 0)]
    )


def compute_expected_near_duplicates(data_dir):
    texts = sorted(
        (row["review_id"], row["review"]) for row in read_rows(data_dir, "reviews")
    )
    term_freqs_by_id = {
        review_id: Counter(re.findall("[a-z0-9]{2,}|[0-9]", text.lower()))
        for review_id, text in texts
        if text is not None
    }
    doc_freqs = Counter(
        token for term_freqs in term_freqs_by_id.values() for token in term_freqs
    )
    seen = set()
    postings = defaultdict(list)
    distances = {}
    for review_id, term_freqs in term_freqs_by_id.items():
        tfidf = {
            token: n * math.log((len(term_freqs_by_id) + 1) / (doc_freqs[token] + 1))
            for token, n in term_freqs.items()
        }
        norm = math.hypot(*tfidf.values())
        cosines = defaultdict(float)
        if norm and frozenset(term_freqs.items()) not in seen:
            seen.add(frozenset(term_freqs.items()))
            for token, weight in tfidf.items():
                for other_id, other_weight in postings[token]:
                    cosines[other_id] += weight / norm * other_weight
                postings[token].append((review_id, weight / norm))
        for other_id, cosine in cosines.items():
            if cosine > 1 - 0.5**2 / 2:
                distances[other_id, review_id] = math.sqrt(max(2 - 2 * cosine, 0))
    return distances


def test_near_duplicate_reviews(spark, data_dir, tmp_path):
    expected = compute_expected_near_duplicates(data_dir)
    rows = reviews.near_duplicate_reviews(spark, data_dir, path=str(tmp_path)).collect()
    actual = {(left_id, right_id): distance for left_id, right_id, distance in rows}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=1e-6)
    assert len(rows) == len(actual) >= 0.95 * len(expected)
    stored_dtypes = dict(spark.read.parquet(str(tmp_path)).dtypes)
    assert (
        stored_dtypes["vector"].startswith("struct<indices")
        and stored_dtypes["signature"] == "array<int>"
    )
