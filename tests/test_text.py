"""Tests for the TF-IDF operators and the review queries that have no SQL equivalent."""

from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyplane.jobs.reviews import tfidf_matrix
from tallyplane.operators import joins, tfidf
from tallyplane.operators.heavy_hitters import approx_top_values
from tallyplane.operators.tfidf import Vocabulary
from tallyplane.plans import reviews, reviews_sql
from tallyplane.workspace import create_local_df
from tests.helpers import (
    assert_same_rows,
    distance_matrix,
    get_physical_plan,
    read_rows,
    run_sql,
)

# Synthetic reviews: four documents (one with no tokens) and a null.
TEXTS = ["Nice hotel, nice staff!", " A 5 star HOTEL ", "café x", "a !", None]


@pytest.fixture
def documents(spark):
    return create_local_df(spark, enumerate(TEXTS, 1), "doc_id int, text string")


def test_pivot_and_matrix_return_same_wide_table(documents):
    vocabulary = Vocabulary.fit(documents, "text")
    wide_df = vocabulary.pivot(vocabulary.weights(documents, "text"), "doc_id")
    assert wide_df.columns == ["doc_id", "5", "caf", "hotel", "nice", "staff", "star"]
    expected = [
        (1, None, None, 0.511, 1.833, 0.916, None),
        (2, 0.916, None, 0.511, None, None, 0.916),
        (3, None, 0.916, None, None, None, None),
    ]
    assert_same_rows(wide_df, expected)
    assert vocabulary.matrix(documents, "text").dtypes == wide_df.dtypes
    assert_same_rows(vocabulary.matrix(documents, "text"), expected)


def test_vocabulary_ranks_by_document_frequency_and_breaks_ties_by_token(documents):
    vocabulary = Vocabulary.fit(documents, "text", size=3)
    assert vocabulary.tokens == ("5", "caf", "hotel")
    assert vocabulary.idfs == pytest.approx([log(5 / 2), log(5 / 2), log(5 / 3)])


def test_token_in_every_document_is_kept_with_zero_weight(spark):
    texts = create_local_df(
        spark, [(1, "room room"), (2, "room 7")], "doc_id int, text string"
    )
    weights = Vocabulary.fit(texts, "text").weights(texts, "text")
    assert_same_rows(weights, [(1, "room", 0), (2, "room", 0), (2, "7", log(3 / 2))])


def test_vocabulary_save_load_round_trip(spark, documents, tmp_path):
    vocabulary = Vocabulary.fit(documents, "text")
    vocabulary.save(spark, str(tmp_path))
    assert Vocabulary.load(spark, str(tmp_path)) == vocabulary


def test_pivot_rejects_id_column_that_collides_with_token(documents):
    renamed_df = documents.withColumnRenamed("doc_id", "Hotel")
    vocabulary = Vocabulary.fit(renamed_df, "text")
    with pytest.raises(ValueError, match="name of a token"):
        vocabulary.pivot(vocabulary.weights(renamed_df, "text"), "Hotel")


def test_tokens_can_share_names_with_intermediate_columns(spark):
    texts = create_local_df(
        spark, [(1, "token text tf idf count null")], "doc_id int, text string"
    )
    vocabulary = Vocabulary.fit(texts, "text")
    pivoted_df = vocabulary.pivot(vocabulary.weights(texts, "text"), "doc_id")
    for wide_df in (pivoted_df, vocabulary.matrix(texts, "text")):
        assert wide_df.first().asDict() == {"doc_id": 1} | dict.fromkeys(
            vocabulary.tokens, 0
        )


def test_documents_are_weighted_without_shuffle(spark, sample_dir):
    texts = reviews.review_texts(spark, sample_dir)
    for result in (
        tfidf.term_frequency(texts, "review"),
        reviews.long_weights(spark, sample_dir),
    ):
        assert "Exchange hashpartitioning" not in get_physical_plan(result)
        assert get_physical_plan(result).count("regexp_extract_all") == 1


def test_tfidf_matrix_from_csv_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text('Review,Rating\n"Nice hotel, nice",5\n\n,3\n')
    (tmp_path / "in/b.csv").write_text("Review,Rating\na !,1\nHotel,2\n")
    for _ in range(2):
        matrix = tfidf_matrix(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert matrix.columns == ["line_id", "hotel", "nice"]
    assert matrix.collect() == [(2, 0.288, 1.386), (7, 0.288, None)]


def compute_weight_matrix(data_dir):
    """Return the document IDs, vocabulary and dense TF-IDF matrix (NaN for absent tokens)."""
    ids = sorted(
        review_id for review_id, _ in run_sql(data_dir, reviews_sql.REVIEW_TEXTS)[0]
    )
    weights, _ = run_sql(data_dir, reviews_sql.TFIDF_WEIGHTS_LONG)
    tokens = sorted({token for _, token, _ in weights})
    matrix = np.full((len(ids), len(tokens)), np.nan)
    for review_id, token, weight in weights:
        matrix[np.searchsorted(ids, review_id), tokens.index(token)] = weight
    return ids, tokens, matrix


def test_wide_weights(spark, filled_dir):
    ids, tokens, matrix = compute_weight_matrix(filled_dir)
    wide_df = reviews.wide_weights(spark, filled_dir)
    assert wide_df.columns == ["review_id", *tokens]
    expected = [
        (review_id, *np.where(np.isnan(row), None, row.round(3)))
        for review_id, row in zip(ids, matrix)
        if not np.isnan(row).all()
    ]
    assert_same_rows(wide_df, expected)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_review_keywords(spark, filled_dir, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    idf_df = reviews.inverse_document_frequency(spark, filled_dir)
    idf = dict(idf_df.select("token", "idf").collect())
    weights_by_review = defaultdict(list)
    for review_id, token, count in run_sql(filled_dir, reviews_sql.TERM_FREQUENCY)[0]:
        weights_by_review[review_id].append((-count * idf[token], token))
    expected = [
        (review_id, token, -weight, rank)
        for review_id, weights in weights_by_review.items()
        for rank, (weight, token) in enumerate(sorted(weights)[:5], 1)
    ]
    assert_same_rows(reviews.review_keywords(spark, filled_dir), expected)


def test_predicted_ratings_match_least_squares_and_beat_mean_baseline(
    spark, sample_dir
):
    ids, _, matrix = compute_weight_matrix(sample_dir)
    ratings = {
        row["review_id"]: row["rating"] for row in read_rows(sample_dir, "reviews")
    }
    rated = [
        index
        for index, review_id in enumerate(ids)
        if ratings[review_id] in list("12345")
    ]
    features = np.column_stack([np.nan_to_num(matrix[rated]), np.ones(len(rated))])
    labels = np.array([int(ratings[ids[index]]) for index in rated])
    n_train = 7 * len(rated) // 10
    predictions = (
        features[n_train:] @ np.linalg.lstsq(features[:n_train], labels[:n_train])[0]
    )
    expected = zip(
        [ids[index] for index in rated[n_train:]], labels[n_train:], predictions
    )
    assert_same_rows(
        reviews.predicted_ratings(spark, sample_dir), expected, tolerance=1e-7
    )
    errors = predictions - labels[n_train:]
    baseline_errors = labels[:n_train].mean() - labels[n_train:]
    assert np.median(abs(errors)) < np.median(abs(baseline_errors))


def test_predicted_ratings_are_finite_with_fewer_reviews_than_tokens(spark, odd_dir):
    predictions = [
        row.prediction for row in reviews.predicted_ratings(spark, odd_dir).collect()
    ]
    assert predictions and np.isfinite(predictions).all()


def test_similar_reviews(spark, filled_dir):
    ids, _, matrix = compute_weight_matrix(filled_dir)
    norms = np.linalg.norm(np.nan_to_num(matrix), axis=1)
    index_by_id = {
        review_id: index for index, review_id in enumerate(np.array(ids)[norms > 0])
    }
    normalized = np.nan_to_num(matrix)[norms > 0] / norms[norms > 0, np.newaxis]
    distances = distance_matrix(normalized, normalized) + np.diag(
        np.full(len(normalized), np.inf)
    )
    rows = reviews.similar_reviews(spark, filled_dir).collect()
    assert len({row.review_id for row in rows}) == len(rows)
    hits = 0
    for review_id, neighbor_id, distance in rows:
        row_distances = distances[index_by_id[review_id]]
        assert (
            distance == pytest.approx(row_distances[index_by_id[neighbor_id]], abs=1e-9)
            and distance < 0.4
        )
        hits += distance <= row_distances.min() + 1e-9
    assert hits >= 0.95 * np.count_nonzero(distances.min(axis=1) < 0.4) > 0


def test_estimated_top_vocabulary(spark, filled_dir):
    exact_counts = dict(run_sql(filled_dir, reviews_sql.DOCUMENT_FREQUENCY)[0])
    estimates = dict(reviews.estimated_top_vocabulary(spark, filled_dir).collect())
    assert estimates == pytest.approx(
        {token: exact_counts[token] for token in estimates}, rel=0.05
    )
    assert len(estimates) == 100
    max_excluded_count = max(
        count for token, count in exact_counts.items() if token not in estimates
    )
    assert max_excluded_count <= 1.06 * min(exact_counts[token] for token in estimates)


@pytest.mark.parametrize(
    "share_of_common", [2, 2000], ids=["sketch suffices", "too flat"]
)
def test_top_values_stay_accurate_when_sketch_overflows(spark, share_of_common):
    value = when(col("id") % share_of_common == 0, -1 - col("id") % 3).otherwise(
        col("id")
    )
    values_df = spark.range(60_000).select(value.alias("value"))
    exact_counts = dict(
        Counter(row.value for row in values_df.collect()).most_common(3)
    )
    estimates = approx_top_values(values_df, "value", 3, tolerance=0.05, slots=1024)
    assert dict(estimates.collect()) == pytest.approx(exact_counts, rel=0.05)


@pytest.mark.parametrize(
    "query",
    [
        reviews.wide_weights,
        reviews.review_keywords,
        reviews.predicted_ratings,
        reviews.similar_reviews,
        reviews.estimated_top_vocabulary,
    ],
)
def test_empty_corpus(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
