"""Document quality classifier with hierarchical empirical Bayes priors for host and path.

A logistic regression scores each text. The predicted probabilities are aggregated by path and host
to estimate the variance at each level. These variances determine how strongly each path is shrunk
toward its host, and each host toward the corpus mean. A document's prior is the leave-one-out
estimate of its path's positive rate, and its text supplies the likelihood ratio.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    xxhash64,
)

from tallyplane.llm.batches import list_array, text_udf
from tallyplane.llm.text_features import (
    N_FEATURES,
    N_SHAPE_FEATURES,
    extract_text_features,
)
from tallyplane.operators.joins import lookup_join
from tallyplane.workspace import ScratchSpace, materialize

MAX_TRAINING_ROWS = 20_000
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_RANGE = (2.0, 1e9)
_RATE_EPSILON = 1e-6
_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50


def url_host(url: Column) -> Column:
    """Extract the lowercase host without ``www.``, or null if the URL is null or malformed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Extract the first directory of the URL path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


class TextClassifier(NamedTuple):
    """Logistic regression on ``extract_text_features``, with its training set's prior log odds."""

    weights: np.ndarray
    intercept: float
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> TextClassifier:
        """Train on at most ``max_rows`` labeled documents, sampled by ID hash.

        Labels are 1 for high quality and 0 for low quality. Rows with a null label or ID are
        dropped, labels are averaged per ID, and only one text is used per ID. With no training
        examples, the model predicts a probability of 0.5 for every text.
        """
        sample_df = (
            labels.select(
                col(id_col).alias("id"), col(label_col).cast("double").alias("label")
            )
            .dropna()
            .groupBy("id")
            .agg(avg("label").alias("label"))
            .orderBy(xxhash64("id"), "id")
            .limit(max_rows)
        )

        def featurize(texts: pa.Array) -> pa.Array:
            return list_array(
                extract_text_features(texts).ravel(),
                np.arange(len(texts) + 1) * N_FEATURES,
            )

        examples = (
            docs.select(id_col, text_col)
            .toDF("id", "text")
            .join(broadcast(sample_df), "id")
            .withColumn("features", text_udf(lambda: featurize, "array<float>")("text"))
            .groupBy("id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("id")
        )
        features = examples["features"].combine_chunks().flatten().to_numpy()
        return _fit_logistic(
            features.reshape(-1, N_FEATURES), examples["label"].to_numpy()
        )

    def log_odds(self, text: Column | str) -> Column:
        """Predict the log odds that the text is high quality. The text may be null."""
        weights, intercept = self.weights, self.intercept

        def make_predict_fn() -> Callable[[pa.Array], pa.Array]:
            return lambda texts: pa.array(
                (extract_text_features(texts) * weights).sum(axis=1) + intercept
            )

        return text_udf(make_predict_fn, "double")(text)


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> TextClassifier:
    """Fit an L2-regularized logistic regression by Newton's method, standardizing shape features."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return TextClassifier(np.zeros(N_FEATURES), prior, prior)
    means = features.mean(axis=0, dtype=float)
    scales = np.ones(N_FEATURES)
    scales[:N_SHAPE_FEATURES] = np.maximum(
        features[:, :N_SHAPE_FEATURES].std(axis=0), 0.01
    )
    design_matrix = np.column_stack([(features - means) / scales, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights + prior
        log_loss = np.logaddexp(0, log_odds) - labels * log_odds
        return log_loss.sum() + _L2_PENALTY * weights @ weights / 2

    weights = np.zeros(N_FEATURES + 1)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = (1 + np.tanh((design_matrix @ weights + prior) / 2)) / 2
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - _L2_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    unscaled_weights = weights[:-1] / scales
    return TextClassifier(
        unscaled_weights, float(weights[-1] + prior - unscaled_weights @ means), prior
    )


def score_documents(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column | str,
    path: Column | str,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's ID, ``text_score``, ``host_rate``, ``path_rate``, ``score`` and ``kept``.

    The scores and rates are all probabilities of high quality. ``kept`` is true when the combined
    ``score`` is at least ``min_score``. Null text is treated as empty, and a null host or path
    forms its own group. Every input row produces one output row and contributes to its host and
    path statistics, regardless of ID. Texts are not truncated, other columns are ignored, and empty
    input produces no rows.
    """
    predictions_df = docs.select(id_col, host, path, classifier.log_odds(text_col))
    scored_df = pool_evidence(
        predictions_df.toDF("id", "host", "path", "log_odds"), classifier.prior_log_odds
    )
    return scored_df.withColumn("kept", col("score") >= min_score).withColumnRenamed(
        "id", id_col
    )


def pool_evidence(predictions_df: DataFrame, prior_log_odds: float) -> DataFrame:
    """Combine any classifier's ``log_odds`` with the positive rates per ``host`` and ``path``.

    ``prior_log_odds`` is the classifier's built-in prior, which is replaced by the path-level prior.
    """
    text_scores_df = materialize(predictions_df).withColumn(
        "text_score", _sigmoid(col("log_odds"))
    )
    text_score = col("text_score")
    n = col("n")
    total = col("total")
    with ScratchSpace() as scratch:
        path_stats_df = text_scores_df.groupBy("host", "path").agg(
            count("*").cast("double").alias("n"),
            F.sum(text_score).alias("total"),
            F.sum(text_score * text_score).alias("squares"),
        )
        priors_df = materialize(
            _compute_path_priors(scratch.store(path_stats_df), scratch)
        )

    strength = col("strength")
    path_rate = (total - text_score + strength * col("prior_rate")) / (n - 1 + strength)
    score = _sigmoid(col("log_odds") - prior_log_odds + _logit(path_rate))
    return lookup_join(
        text_scores_df,
        priors_df,
        ["host", "path"],
        usage=priors_df.select("host", "path", "n"),
    ).select(
        "id",
        text_score,
        "host_rate",
        path_rate.alias("path_rate"),
        score.alias("score"),
    )


class Priors(NamedTuple):
    """Corpus-wide positive rate, and the host and path prior strengths as document pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float


def estimate_priors(path_stats_df: DataFrame) -> Priors:
    """Estimate priors from each path's ``n``, ``total`` and ``squares``.

    Uses the method of moments for a nested design. Each level's prior strength is the within-path
    variance divided by that level's variance component.
    """
    host_stats_df = path_stats_df.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        expr("count(*) AS n_paths"),
        expr("sum(total * total / n) AS path_fit"),
        expr("sum(n * n) AS path_pairs"),
    )
    stats = host_stats_df.selectExpr(
        *(f"sum({name}) AS {name}" for name in host_stats_df.columns[1:]),
        "count(*) AS n_hosts",
        "sum(total * total / n) AS host_fit",
        "sum(n * n) AS host_pairs",
        "sum(path_pairs / n) AS nested_pairs",
    ).first()
    if not stats.n_hosts:
        return Priors(0.5, _PRIOR_STRENGTH_RANGE[1], _PRIOR_STRENGTH_RANGE[1])

    def estimate_variance(excess_ss: float, weight: float) -> float:
        return max(excess_ss / weight, 0.0) if weight > 0.5 else 0.0

    def compute_strength(level_var: float) -> float:
        return float(
            np.clip(
                within_var / level_var if level_var else np.inf, *_PRIOR_STRENGTH_RANGE
            )
        )

    # If no path has at least two documents, within-path and between-path variance are confounded,
    # so fall back to a coarser grouping.
    group_ss, n_groups = next(
        (
            level
            for level in (
                (stats.path_fit, stats.n_paths),
                (stats.host_fit, stats.n_hosts),
            )
            if stats.n > level[1]
        ),
        (stats.total**2 / stats.n, 1),
    )
    within_var = estimate_variance(stats.squares - group_ss, stats.n - n_groups)
    path_var = estimate_variance(
        stats.path_fit - stats.host_fit - (stats.n_paths - stats.n_hosts) * within_var,
        stats.n - stats.nested_pairs,
    )
    explained_ss = (stats.n_hosts - 1) * within_var + (
        stats.nested_pairs - stats.path_pairs / stats.n
    ) * path_var
    host_var = estimate_variance(
        stats.host_fit - stats.total**2 / stats.n - explained_ss,
        stats.n - stats.host_pairs / stats.n,
    )
    return Priors(
        stats.total / stats.n, compute_strength(host_var), compute_strength(path_var)
    )


def _compute_path_priors(path_stats_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each path's totals, its host's posterior rate and its prior from sibling paths."""
    rate, host_strength, path_strength = estimate_priors(path_stats_df)
    # A path's effective sample size in the host estimate is bounded by the path prior strength,
    # regardless of its document count.
    discount = path_strength / (col("n") + path_strength)
    weight = col("n") * discount
    positives = col("total") * discount
    host_stats_df = path_stats_df.groupBy("host").agg(
        (F.sum(weight) + host_strength).alias("host_weight"),
        (F.sum(positives) + host_strength * rate).alias("host_good"),
    )
    host_weight = col("host_weight")
    host_positives = col("host_good")
    return lookup_join(path_stats_df, scratch.store(host_stats_df), ["host"]).select(
        "host",
        "path",
        "n",
        "total",
        (host_positives / host_weight).alias("host_rate"),
        ((host_positives - positives) / (host_weight - weight)).alias("prior_rate"),
        (1 / (1 / path_strength + 1 / (host_weight - weight))).alias("strength"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(rate: Column) -> Column:
    clipped = least(greatest(rate, lit(_RATE_EPSILON)), lit(1 - _RATE_EPSILON))
    return log(clipped / (1 - clipped))
