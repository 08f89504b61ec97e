"""Holdout and k-fold validation of least-squares fits.

A single pass computes summary statistics for every fold. Each fold's model is trained on the sum
of the other folds' summaries and evaluated on its own, so the cost does not grow with the number
of folds. The error is null when the fit has no unique solution or the test set is empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyplane.functions.vectors import linear_prediction
from tallyplane.operators.least_squares import (
    FitSummary,
    LabeledPoints,
    summarize_parts,
)
from tallyplane.operators.splits import (
    NUM_FOLDS,
    TRAIN_FRACTION,
    assign_folds,
    holdout_split,
)
from tallyplane.workspace import create_local_df


class ValidationResult(NamedTuple):
    """Row counts, fitted weights and test MSE for one train/test split."""

    n_train: int
    n_test: int
    weights: np.ndarray | None
    mse: float | None


def _fit_and_evaluate(train: FitSummary, test: FitSummary) -> ValidationResult:
    weights = train.solve()
    return ValidationResult(train.n, test.n, weights, test.mse(weights))


def evaluate_holdout(
    points: LabeledPoints,
    order_col: str,
    train_fraction: Fraction | float = TRAIN_FRACTION,
) -> ValidationResult:
    """Train on the first rows ordered by the unique integer ``order_col``; evaluate on the rest."""
    split = LabeledPoints(
        holdout_split(points.rows, order_col, train_fraction), points.dimension
    )
    summaries = summarize_parts(split, col("subset") == "test")
    return _fit_and_evaluate(train=summaries[0], test=summaries[1])


def evaluate_folds(
    points: LabeledPoints, id_col: str, num_folds: int = NUM_FOLDS, seed: int = 0
) -> tuple[DataFrame, list[ValidationResult]]:
    """Return the rows with a ``fold`` column and the validation result for each held-out fold."""
    folds_df = assign_folds(points.rows, id_col, num_folds, seed)
    summaries = summarize_parts(LabeledPoints(folds_df, points.dimension), col("fold"))
    results = []
    for fold in range(num_folds):
        train_summaries = [summaries[i] for i in range(num_folds) if i != fold]
        results.append(
            _fit_and_evaluate(
                sum(train_summaries, FitSummary.empty(points.dimension)),
                summaries[fold],
            )
        )
    return folds_df, results


def mean_validation_error(results: Sequence[ValidationResult]) -> float | None:
    """Return the unweighted mean MSE of the results, or None if any MSE is missing."""
    errors = [result.mse for result in results]
    return None if None in errors else fmean(errors)


def cross_validate(
    points: LabeledPoints, id_col: str, num_folds: int = NUM_FOLDS, seed: int = 0
) -> DataFrame:
    """Return ``n_train``, ``n_test`` and ``mse`` per ``fold``, with the mean MSE as ``cv_mse``."""
    _, results = evaluate_folds(points, id_col, num_folds, seed)
    cv_mse = mean_validation_error(results)
    return create_local_df(
        points.rows.sparkSession,
        [(fold, r.n_train, r.n_test, r.mse, cv_mse) for fold, r in enumerate(results)],
        "fold int, n_train bigint, n_test bigint, mse double, cv_mse double",
    )


def predict_out_of_fold(
    points: LabeledPoints, id_col: str, num_folds: int = NUM_FOLDS, seed: int = 0
) -> DataFrame:
    """Append ``fold`` and the ``prediction`` from the model trained on the other folds."""
    folds_df, results = evaluate_folds(points, id_col, num_folds, seed)
    predictions = [
        when(col("fold") == fold, linear_prediction("features", result.weights))
        for fold, result in enumerate(results)
        if result.weights is not None
    ]
    return folds_df.withColumn(
        "prediction", coalesce(*predictions, lit(None).cast("double"))
    )
