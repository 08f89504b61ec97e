"""Test the quality classifier's held-out accuracy and the effect of hierarchical pooling."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyplane.llm import queries
from tallyplane.llm.quality_model import (
    TextClassifier,
    estimate_priors,
    pool_evidence,
    score_documents,
    url_host,
    url_section,
)
from tallyplane.operators import joins
from tallyplane.workspace import create_local_df
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SCORED_SCHEMA = "id long, host string, path string, log_odds double"
PATH_STATS_SCHEMA = "host int, n double, total double, squares double"


def sample_site_labels(seed, n_hosts, host_strength, path_strength):
    """Yield (host, path, labels), sampling binary quality labels from nested beta priors."""
    rng = np.random.RandomState(seed)
    for host, host_rate in enumerate(
        rng.beta(host_strength / 2, host_strength / 2, n_hosts)
    ):
        for path in range(4):
            path_rate = rng.beta(
                path_strength * host_rate + 1e-9, path_strength * (1 - host_rate) + 1e-9
            )
            yield host, path, rng.rand(rng.randint(1, 40)) < path_rate


def test_estimate_priors_recovers_prior_strengths(spark):
    sites = sample_site_labels(0, 3000, host_strength=4, path_strength=20)
    path_stats = [
        (host, *map(float, (len(labels), labels.sum(), labels.sum())))
        for host, _, labels in sites
    ]
    priors = estimate_priors(create_local_df(spark, path_stats, PATH_STATS_SCHEMA))
    assert priors == pytest.approx((0.5, 4, 20), rel=0.12)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_pooling_improves_a_weak_classifier(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    samples = [
        (f"h{h}", f"p{p}", x)
        for h, p, labels in sample_site_labels(1, 80, 1, 10)
        for x in labels
    ]
    y_true = np.array([sample[2] for sample in samples])
    # These are the exact log odds for unit-variance Gaussian noise around class means of +-0.75.
    log_odds = 1.5 * (np.random.RandomState(2).randn(len(y_true)) + 1.5 * y_true - 0.75)
    rows = [
        (i, *sample[:2], logit)
        for i, (sample, logit) in enumerate(zip(samples, log_odds.tolist()))
    ]
    pooled = (
        pool_evidence(create_local_df(spark, rows, SCORED_SCHEMA), 0.0)
        .toArrow()
        .sort_by("id")
    )
    brier_scores = [
        np.square(pooled[name].to_numpy() - y_true).mean()
        for name in ("text_score", "score")
    ]
    assert brier_scores[1] < 0.85 * brier_scores[0]


def test_rates_are_leave_one_out_and_shrink_more_for_sparse_sites(spark):
    sites = {
        "good": (200, 3),
        "other": (200, 2),
        "large": (200, -3),
        "small": (3, -3),
        "lone": (1, -3),
    }
    noise = iter(np.random.RandomState(3).randn(1000).tolist())
    rows = [
        (host, None, logit + next(noise))
        for host, (n, logit) in sites.items()
        for _ in range(n)
    ]
    scored_df = create_local_df(
        spark, [(i, *row) for i, row in enumerate(rows)], SCORED_SCHEMA
    )
    pooled = collect_by_id(pool_evidence(scored_df, 0.0))
    rates = {host: pooled[i].path_rate for i, (host, _, _) in enumerate(rows)}
    assert rates["large"] < rates["small"] < rates["lone"] < rates["good"]
    assert rates["lone"] == pytest.approx(
        np.mean([row.text_score for row in pooled.values()])
    )


def test_handles_edge_case_rows_and_labels(spark):
    clean_texts = [generate_text(seed, 20 + 10 * seed) for seed in range(30)]
    # Corrupt the same texts to create low-quality examples.
    corrupted_texts = [text.replace(" ", "$$$ ") for text in clean_texts]
    texts = [
        *clean_texts,
        *corrupted_texts,
        *EDGE_CASE_TEXTS,
        generate_text(0, 400_000),
        clean_texts[0],
        clean_texts[1],
    ]
    ids = [*range(len(texts) - 2), 0, None]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts, ids))
    label_rows = [(i, int(i < 30)) for i in range(0, 60, 2)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    labels_df = with_conflicting_columns(
        create_local_df(spark, label_rows, "doc_id long, quality int")
    )
    rows = score_documents(
        docs_df, TextClassifier.fit(docs_df, labels_df), "source", "lang"
    ).collect()
    assert sorted((row.doc_id for row in rows), key=str) == sorted(ids, key=str)
    assert all(0 <= value <= 1 for row in rows for value in row[1:5])
    assert all(row.kept == (row.doc_id < 30) for row in rows if row.doc_id in range(60))


def test_all_documents_score_equally_and_are_kept_without_labels(spark):
    docs_df = make_documents_df(spark, ["a", None])
    labels_df = create_local_df(spark, [], queries.SCHEMAS["labels"])
    classifier = TextClassifier.fit(docs_df, labels_df)
    scored_df = score_documents(docs_df, classifier, "source", "lang")
    assert_same_rows(scored_df, [(i, 0.5, 0.5, 0.5, 0.5, True) for i in (0, 1)])
    assert (
        score_documents(
            make_documents_df(spark, []), classifier, "source", "lang"
        ).collect()
        == []
    )


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://WWW.Example.org:80/news/a/b?c=/d/",
        "http://example.org/a",
        "not a url",
        None,
    ]
    urls_df = create_local_df(spark, enumerate(urls), "id int, url string")
    parsed_df = urls_df.select("id", url_host(col("url")), url_section(col("url")))
    expected = [
        (0, "example.org", "news"),
        (1, "example.org", ""),
        (2, None, None),
        (3, None, None),
    ]
    assert_same_rows(parsed_df, expected)


def test_held_out_accuracy_with_capped_training_sample(spark, sample_dir):
    docs_df, labels_df = (
        queries.load_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classifier = TextClassifier.fit(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_rows=150
    )
    rows = collect_by_id(score_documents(docs_df, classifier, "source", "lang"))
    held_out = [
        label for label in read_rows(sample_dir, "labels") if label["doc_id"] % 2
    ]
    assert sum(rows[x["doc_id"]].kept == x["quality"] for x in held_out) >= 0.97 * len(
        held_out
    )


def test_pooled_quality_query(spark, sample_dir):
    rows = collect_by_id(queries.pooled_quality(spark, sample_dir))
    labels = read_rows(sample_dir, "labels")
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert sum(rows[x["doc_id"]].kept == x["quality"] for x in labels) >= 0.99 * len(
        labels
    )
