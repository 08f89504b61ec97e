"""Evaluation of a linear regression model on numeric CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyplane.operators.least_squares import LabeledPoints
from tallyplane.operators.validation import (
    evaluate_folds,
    evaluate_holdout,
    mean_validation_error,
)
from tallyplane.sources.measurements import (
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    read_numeric_csv,
)
from tallyplane.sources.outputs import validate_paths, write_text
from tallyplane.workspace import create_local_df

REPORT_FOLDS = 2
# Format of the single line written to the metrics file.
METRICS_LOG_FORMAT = "CV MSE: %s, validation set MSE: %s"


def regression_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rejects_path: str | None = None,
    folds: int = REPORT_FOLDS,
) -> DataFrame:
    """Write a regression's cross-validation and 70/30 holdout MSE as a single line of text.

    Input files contain a row index, ``x1``, ``x2`` and the label ``y``. The holdout split follows
    file and line order, while cross-validation shuffles all valid rows. Malformed lines are written
    to ``rejects_path``, by default ``<output_path>_rejected``. Returns the split sizes and both
    MSE values.
    """
    validate_paths(spark, input_path, output_path)
    rejects_path = rejects_path or f"{output_path.rstrip('/')}_rejected"
    measurements_df = read_numeric_csv(spark, input_path, rejects_path)
    points = LabeledPoints.from_columns(
        measurements_df, FEATURE_COLUMNS, LABEL_COLUMN, keep=["line_id"]
    )
    holdout = evaluate_holdout(points, "line_id")
    _, fold_results = evaluate_folds(points, "line_id", folds)
    n_rows = holdout.n_train + holdout.n_test
    report_df = create_local_df(
        spark,
        [
            (
                n_rows,
                holdout.n_train,
                holdout.n_test,
                holdout.mse,
                mean_validation_error(fold_results),
            )
        ],
        "n bigint, n_train bigint, n_test bigint, holdout_mse double, cv_mse double",
    )
    write_text(
        report_df.select("cv_mse", "holdout_mse"), METRICS_LOG_FORMAT, output_path
    )
    return report_df
