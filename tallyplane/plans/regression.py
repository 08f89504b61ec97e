"""Queries that train, validate, save and apply linear regression models."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, log1p, sequence, try_element_at

from tallyplane.functions.vectors import assemble_vector, unpack_vector
from tallyplane.ml import LinearModel, LinearRegressor
from tallyplane.operators import descent, least_squares, splits, validation
from tallyplane.operators.descent import FitError
from tallyplane.operators.least_squares import LabeledPoints
from tallyplane.plans.inputs import NUM_POINT_FEATURES, NUM_VECTOR_FEATURES, load_points
from tallyplane.sources.listings import parse_listings
from tallyplane.sources.measurements import (
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    parse_numeric_csv,
)
from tallyplane.sources.outputs import save_stage
from tallyplane.sources.tables import load_table
from tallyplane.workspace import materialize, new_temp_path, create_local_df

WEIGHT_NAMES = ("w1", "w2", "w3", "intercept")
# Fixed model for the labeled points: three coefficients followed by the intercept.
FIXED_WEIGHTS = (1.5, 0.3, -0.7, 2.0)
LEARNING_RATE_GRID = (0.00001, 0.001, 0.01, 0.1, 0.5, 1.0)
GRID_SEARCH_STEPS = 200
LISTING_FEATURES = ("nights", "reviews", "days")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labelled_points")


def _load_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_numeric_csv(load_table(spark, data_dir, "measurement_lines")).rows


def _build_point_regressor(**params) -> LinearRegressor:
    return LinearRegressor(
        featuresCol="x",
        labelCol="y",
        numFeatures=NUM_POINT_FEATURES,
        handleInvalid="keep",
        **params,
    )


def _build_training_report(regressor: LinearRegressor, rows: DataFrame) -> DataFrame:
    """Fit the regressor and return a one-row summary, with null results if fitting fails."""
    try:
        summary = regressor.fit(rows).summary
        report_row = (
            summary.n,
            summary.weights,
            summary.n_steps,
            summary.converged,
            summary.mse,
        )
    except FitError as error:
        report_row = (error.n, None, None, False, None)
    schema = (
        "n bigint, weights array<double>, n_steps int, converged boolean, mse double"
    )
    return create_local_df(rows.sparkSession, [report_row], schema)


def _null_prediction() -> Column:
    return lit(None).cast("double").alias("prediction")


def measurement_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label of each valid measurement line, without the row index."""
    label = col(LABEL_COLUMN).alias("label")
    return _load_measurements(spark, data_dir).select(
        "line_id", *FEATURE_COLUMNS, label
    )


def design_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid point's design row: its features, a 1 for the intercept and its label."""
    rows = load_points(spark, data_dir).rows
    return rows.select("point_id", least_squares.build_design_row().alias("design_row"))


def given_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every point with the fixed model; invalid vectors get a null prediction."""
    model = LinearModel(weights=FIXED_WEIGHTS, featuresCol="x", handleInvalid="keep")
    return model.transform(_points(spark, data_dir).drop("y")).select(
        "point_id", "prediction"
    )


def given_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fixed model's mean squared error (MSE) on the valid points."""
    return least_squares.mean_squared_error(load_points(spark, data_dir), FIXED_WEIGHTS)


def given_model_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fixed model's MSE gradient, which shows which weights have drifted."""
    return least_squares.compute_mse_gradient(
        load_points(spark, data_dir), FIXED_WEIGHTS
    )


def descent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the labeled points by gradient descent and report the weights, step count and MSE."""
    report = _build_training_report(_build_point_regressor(), _points(spark, data_dir))
    return report.select(
        "n", *unpack_vector("weights", WEIGHT_NAMES), "n_steps", "converged", "mse"
    )


def wide_descent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 32-feature labeled vectors by gradient descent and return one row per weight."""
    regressor = LinearRegressor(
        labelCol="y", numFeatures=NUM_VECTOR_FEATURES, handleInvalid="skip"
    )
    report = _build_training_report(
        regressor, load_table(spark, data_dir, "feature_vectors")
    )
    weight_no = explode(sequence(lit(1), lit(NUM_VECTOR_FEATURES + 1)))
    return report.withColumn("weight_no", weight_no).select(
        "weight_no", try_element_at("weights", "weight_no").alias("weight"), "n_steps"
    )


def measurement_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the measurements by exact least squares; gradient descent fails on their unscaled features."""
    rows = _load_measurements(spark, data_dir)
    regressor = LinearRegressor(
        solver="exact",
        labelCol=LABEL_COLUMN,
        numFeatures=len(FEATURE_COLUMNS),
        handleInvalid="skip",
    )
    report = _build_training_report(
        regressor, rows.withColumn("features", assemble_vector(rows, FEATURE_COLUMNS))
    )
    return report.select(
        "n", *unpack_vector("weights", ["w1", "w2", "intercept"]), "mse"
    )


def fit_from_saved_settings(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Save and reload an unfitted pipeline, then train with its restored parameters."""
    pipeline_path = path or new_temp_path(spark, "workflow")
    save_stage(
        spark,
        Pipeline(stages=[_build_point_regressor(learningRate=0.2, tol=1e-4)]),
        pipeline_path,
    )
    (regressor,) = Pipeline.load(pipeline_path).getStages()
    return _build_training_report(regressor, _points(spark, data_dir)).select(
        lit(regressor.getLearningRate()).alias("learning_rate"),
        lit(regressor.getTol()).alias("tol"),
        "n",
        *unpack_vector("weights", WEIGHT_NAMES),
        "mse",
    )


def saved_model_predictions(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Train, save and reload a model, then score every point with it."""
    points = _points(spark, data_dir)
    model_path = path or new_temp_path(spark, "model")
    try:
        save_stage(spark, _build_point_regressor().fit(points), model_path)
    except FitError:
        return points.select("point_id", _null_prediction())
    return (
        LinearModel.load(model_path)
        .transform(points.drop("y"))
        .select("point_id", "prediction")
    )


def sql_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the trained model as a SQL function and use it to score the valid points."""
    rows = load_points(spark, data_dir).rows.toDF("point_id", "x", "y")
    try:
        function_name = _build_point_regressor().fit(rows).register(spark)
    except FitError:
        return rows.select("point_id", "y", _null_prediction())
    return spark.sql(
        f"SELECT point_id, y, {function_name}(x) AS prediction FROM {{rows}}", rows=rows
    )


def learning_rate_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 200 gradient descent steps at each of six learning rates, flagging those that diverge."""
    trials = descent.compare_rates(
        load_points(spark, data_dir), LEARNING_RATE_GRID, GRID_SEARCH_STEPS
    )
    return trials.select(
        "learning_rate", "diverged", *unpack_vector("weights", WEIGHT_NAMES), "mse"
    )


def descent_progress(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Return the training history of 200 steps, resuming from a checkpoint halfway through."""
    points = load_points(spark, data_dir)
    checkpoint_path = path or new_temp_path(spark, "descent")
    descent.descend_with_progress(points, checkpoint_path, GRID_SEARCH_STEPS // 2)
    progress = descent.descend_with_progress(points, checkpoint_path, GRID_SEARCH_STEPS)
    return progress.select("step_no", *unpack_vector("weights", WEIGHT_NAMES), "mse")


def holdout_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the first 70% of points by id to ``train`` and the rest to ``test``."""
    return splits.holdout_split(_points(spark, data_dir).select("point_id"), "point_id")


def point_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to one of five equal-sized folds using a deterministic shuffle."""
    return splits.assign_folds(_points(spark, data_dir).select("point_id"), "point_id")


def fold_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of least squares on the valid points."""
    return validation.cross_validate(load_points(spark, data_dir), "point_id")


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid point with the model trained on the other four folds."""
    scored = validation.predict_out_of_fold(load_points(spark, data_dir), "point_id")
    return scored.select("point_id", col("label").alias("y"), "fold", "prediction")


def listing_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress ``ln(1 + price)`` on listing nights, reviews and days, and report the holdout MSE."""
    listings = parse_listings(
        load_table(spark, data_dir, "listing_lines"), *LISTING_FEATURES
    )
    numeric_df = materialize(listings.select("line_id", *LISTING_FEATURES, "price"))
    labeled_df = numeric_df.withColumn("log_price", log1p("price"))
    points = LabeledPoints.from_columns(
        labeled_df, LISTING_FEATURES, "log_price", keep=["line_id"]
    )
    holdout_result = validation.evaluate_holdout(points, "line_id")
    schema = "n_train bigint, n_test bigint, weights array<double>, holdout_mse double"
    weight_names = [*(f"w_{feature}" for feature in LISTING_FEATURES), "intercept"]
    return create_local_df(spark, [holdout_result], schema).select(
        "n_train", "n_test", *unpack_vector("weights", weight_names), "holdout_mse"
    )
