"""Test the regression queries against reference gradient descent and NumPy least squares."""

import re
from collections import Counter
from itertools import islice, pairwise

import numpy as np
import pytest

from tallyplane.plans import regression, regression_sql
from tests.helpers import all_finite, assert_same_rows, read_rows, run_sql


def load_valid_points(data_dir):
    rows = read_rows(data_dir, "labelled_points")
    rows = [
        row for row in rows if all_finite(row["x"], 3) and all_finite([row["y"]], 1)
    ]
    design = np.array([[*row["x"], 1] for row in rows])
    return (
        [row["point_id"] for row in rows],
        design,
        np.array([row["y"] for row in rows]),
    )


def iterate_gradient_descent(design, labels, learning_rate):
    weights = np.zeros(design.shape[1])
    while True:
        yield weights
        weights = weights - learning_rate * 2 * design.T @ (
            design @ weights - labels
        ) / len(labels)


def run_until_convergence(design, labels, learning_rate=0.1, tolerance=1e-5):
    for n_steps, (previous, current) in enumerate(
        pairwise(iterate_gradient_descent(design, labels, learning_rate)), 1
    ):
        if np.linalg.norm(current - previous) <= tolerance:
            return current, n_steps


def compute_mse(design, labels, weights):
    return np.mean((design @ weights - labels) ** 2)


def solve_least_squares(design, labels):
    return np.linalg.lstsq(design, labels)[0]


def test_descent_fit(spark, filled_dir):
    _, design, labels = load_valid_points(filled_dir)
    weights, n_steps = run_until_convergence(design, labels)
    expected = (
        len(labels),
        *weights,
        n_steps,
        True,
        compute_mse(design, labels, weights),
    )
    assert_same_rows(regression.descent_fit(spark, filled_dir), [expected])


def test_wide_descent_fit(spark, filled_dir):
    rows = read_rows(filled_dir, "feature_vectors")
    rows = [
        row
        for row in rows
        if all_finite(row["features"], 32) and all_finite([row["y"]], 1)
    ]
    design = np.array([[*row["features"], 1] for row in rows])
    weights, n_steps = run_until_convergence(
        design, np.array([row["y"] for row in rows])
    )
    expected = [(index, weight, n_steps) for index, weight in enumerate(weights, 1)]
    assert_same_rows(regression.wide_descent_fit(spark, filled_dir), expected)


def test_fit_from_saved_settings(spark, filled_dir):
    _, design, labels = load_valid_points(filled_dir)
    weights, _ = run_until_convergence(design, labels, 0.2, 1e-4)
    expected = (0.2, 1e-4, len(labels), *weights, compute_mse(design, labels, weights))
    assert_same_rows(regression.fit_from_saved_settings(spark, filled_dir), [expected])


def test_saved_model_predictions(spark, filled_dir):
    weights, _ = run_until_convergence(*load_valid_points(filled_dir)[1:])
    expected = [
        (row["point_id"], weights @ [*row["x"], 1] if all_finite(row["x"], 3) else None)
        for row in read_rows(filled_dir, "labelled_points")
    ]
    assert_same_rows(regression.saved_model_predictions(spark, filled_dir), expected)


def test_sql_predictions(spark, filled_dir):
    ids, design, labels = load_valid_points(filled_dir)
    expected = zip(ids, labels, design @ run_until_convergence(design, labels)[0])
    assert_same_rows(regression.sql_predictions(spark, filled_dir), expected)


def test_learning_rate_trials(spark, filled_dir):
    _, design, labels = load_valid_points(filled_dir)
    expected = [(1.0, True, None, None, None, None, None)]
    for learning_rate in (0.00001, 0.001, 0.01, 0.1, 0.5):
        weights = next(
            islice(iterate_gradient_descent(design, labels, learning_rate), 200, None)
        )
        expected.append(
            (learning_rate, False, *weights, compute_mse(design, labels, weights))
        )
    assert_same_rows(regression.learning_rate_trials(spark, filled_dir), expected)


def test_descent_progress_matches_uninterrupted_run(spark, filled_dir):
    _, design, labels = load_valid_points(filled_dir)
    steps = enumerate(islice(iterate_gradient_descent(design, labels, 0.1), 201))
    expected = [
        (step, *weights, compute_mse(design, labels, weights))
        for step, weights in steps
    ]
    assert_same_rows(regression.descent_progress(spark, filled_dir), expected)


def test_measurement_fit(spark, filled_dir):
    rows, _ = run_sql(
        filled_dir, f"SELECT x1, x2, 1, y FROM ({regression_sql.VALID_MEASUREMENTS})"
    )
    design = np.array(rows)[:, :3]
    labels = np.array(rows)[:, 3]
    weights = solve_least_squares(design, labels)
    expected = (len(rows), *weights, compute_mse(design, labels, weights))
    assert_same_rows(regression.measurement_fit(spark, filled_dir), [expected])


def test_listing_price_fit(spark, filled_dir):
    parsed_rows = []
    for row in sorted(
        read_rows(filled_dir, "listing_lines"), key=lambda row: row["line_id"]
    ):
        fields = row["line"].strip("\t").split(",")
        selected_fields = (
            [fields[index] for index in (-6, -5, -1, -7)] if len(fields) >= 7 else [""]
        )
        if all(re.fullmatch("[0-9]+", field) for field in selected_fields):
            parsed_rows.append([float(field) for field in selected_fields])
    design = np.array([[*row[:3], 1] for row in parsed_rows])
    labels = np.log1p(parsed_rows)[:, 3]
    n_train = 7 * len(parsed_rows) // 10
    weights = solve_least_squares(design[:n_train], labels[:n_train])
    expected = (
        n_train,
        len(parsed_rows) - n_train,
        *weights,
        compute_mse(design[n_train:], labels[n_train:], weights),
    )
    assert_same_rows(regression.listing_price_fit(spark, filled_dir), [expected])


def test_out_of_fold_predictions_and_errors_match_numpy(spark, filled_dir):
    ids, design, labels = load_valid_points(filled_dir)
    scored_df = regression.out_of_fold_predictions(spark, filled_dir)
    fold_by_id = dict(scored_df.select("point_id", "fold").collect())
    folds = np.array([fold_by_id[point_id] for point_id in ids])
    predictions, fold_metrics = np.zeros(len(ids)), []
    for fold in range(5):
        is_test = folds == fold
        weights = solve_least_squares(design[~is_test], labels[~is_test])
        predictions[is_test] = design[is_test] @ weights
        fold_metrics.append(
            (
                fold,
                sum(~is_test),
                sum(is_test),
                compute_mse(design[is_test], labels[is_test], weights),
            )
        )
        assert sum(is_test) == len(ids) // 5 + (fold < len(ids) % 5)
    assert_same_rows(scored_df, zip(ids, labels, folds, predictions))
    mean_mse = np.mean([metrics[-1] for metrics in fold_metrics])
    assert_same_rows(
        regression.fold_errors(spark, filled_dir),
        [(*row, mean_mse) for row in fold_metrics],
    )


def test_point_folds_are_balanced_and_shuffled(spark, sample_dir):
    folds = [
        row.fold for row in sorted(regression.point_folds(spark, sample_dir).collect())
    ]
    fold_sizes = Counter(folds)
    assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    assert 0.15 < np.mean([a == b for a, b in pairwise(folds)]) < 0.25


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (regression.descent_fit, [(0, None, None, None, None, None, False, None)]),
        (regression.wide_descent_fit, [(index, None, None) for index in range(1, 34)]),
        (regression.measurement_fit, [(0, None, None, None, None)]),
        (
            regression.fit_from_saved_settings,
            [(0.2, 1e-4, 0, None, None, None, None, None)],
        ),
        (regression.fold_errors, [(fold, 0, 0, None, None) for fold in range(5)]),
        (regression.listing_price_fit, [(0, 0, None, None, None, None, None)]),
        (regression.saved_model_predictions, []),
        (regression.sql_predictions, []),
        (regression.learning_rate_trials, []),
        (regression.descent_progress, []),
        (regression.point_folds, []),
        (regression.out_of_fold_predictions, []),
    ],
)
def test_empty_tables(spark, empty_dir, query, expected):
    assert_same_rows(query(spark, empty_dir), expected)


def test_weight_overflow_returns_nulls(spark, tmp_path):
    rows = [(1, [1e200, 1.0, 2.0], 1.0), (2, [0.5, 0.2, 0.1], 2.0)]
    points_df = spark.createDataFrame(
        rows, "point_id bigint, x array<double>, y double"
    )
    points_df.write.parquet(f"{tmp_path}/labelled_points.parquet")
    data_dir = str(tmp_path)
    assert_same_rows(
        regression.descent_fit(spark, data_dir), [(2, *[None] * 5, False, None)]
    )
    assert_same_rows(
        regression.saved_model_predictions(spark, data_dir), [(1, None), (2, None)]
    )
    assert_same_rows(
        regression.sql_predictions(spark, data_dir), [(1, 1, None), (2, 2, None)]
    )
    assert all(
        row.diverged
        for row in regression.learning_rate_trials(spark, data_dir).collect()
    )
    assert regression.descent_progress(spark, data_dir).count() == 201
