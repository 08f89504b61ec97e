"""Tests for the regression pipeline stages, least-squares summaries and resumable gradient descent."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import col

from tallyplane.ml import LinearModel, LinearRegressor
from tallyplane.operators import descent
from tallyplane.operators.descent import FitError
from tallyplane.operators.least_squares import (
    FitSummary,
    LabeledPoints,
    summarize_points,
)
from tallyplane.operators.splits import assign_folds
from tallyplane.workspace import create_local_df
from tests.helpers import assert_same_rows

TRUE_COEFFICIENTS = [1.5, 0.3, -0.7]


def make_labelled_points(spark, features, labels):
    rows = zip(
        np.asarray(features, dtype=float).tolist(),
        np.asarray(labels, dtype=float).tolist(),
    )
    df = create_local_df(spark, rows, "features array<double>, label double")
    return LabeledPoints(df, len(features[0]))


def compute_training_mse(model, df):
    return RegressionEvaluator(metricName="mse").evaluate(model.transform(df))


@pytest.fixture(scope="module")
def columns(spark):
    rng = np.random.RandomState(1)
    features = rng.rand(100, 3)
    labels = features @ TRUE_COEFFICIENTS + rng.rand(100) * 0.001
    rows = zip(range(100), *features.T, labels)
    return create_local_df(
        spark, rows, "id bigint, a double, b double, c double, label double"
    )


@pytest.fixture(scope="module")
def assembler(spark):
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features")


@pytest.fixture(scope="module")
def vectors(columns, assembler):
    return assembler.transform(columns)


@pytest.mark.parametrize("solver", ["descent", "exact"])
def test_recovers_true_coefficients_from_ml_vectors(vectors, solver):
    model = LinearRegressor(solver=solver).fit(vectors)
    assert model.getWeights()[:3] == pytest.approx(TRUE_COEFFICIENTS, abs=1e-3)
    assert model.summary.converged
    assert compute_training_mse(model, vectors) == pytest.approx(model.summary.mse)
    assert model.summary.mse <= 1e-6


def test_pipeline_and_fitted_model_save_load_round_trip(columns, assembler, tmp_path):
    Pipeline(stages=[assembler, LinearRegressor()]).save(f"{tmp_path}/untrained")
    fitted_model = Pipeline.load(f"{tmp_path}/untrained").fit(columns)
    for _ in range(2):
        fitted_model.write().overwrite().save(f"{tmp_path}/trained")
    loaded_model = PipelineModel.load(f"{tmp_path}/trained")
    assert loaded_model.stages[1].getWeights() == fitted_model.stages[1].getWeights()
    assert compute_training_mse(loaded_model, columns) <= 1e-6
    scored_df = loaded_model.transform(columns.drop("label"))
    assert scored_df.columns == ["id", "a", "b", "c", "features", "prediction"]


def test_param_setters_can_be_chained(vectors):
    df = vectors.withColumnsRenamed({"features": "x", "label": "y"})
    regressor = (
        LinearRegressor().setFeaturesCol("x").setLabelCol("y").setPredictionCol("guess")
    )
    model = regressor.setLearningRate(0.3).setTol(0.01).fit(df)
    assert (model.getLearningRate(), model.getTol()) == (0.3, 0.01)
    assert model.transform(df).columns == [*df.columns, "guess"]


def test_works_with_spark_cross_validator(vectors):
    regressor = LinearRegressor()
    cv_model = CrossValidator(
        estimator=regressor,
        estimatorParamMaps=[{regressor.maxIter: 3}, {regressor.maxIter: 3000}],
        evaluator=RegressionEvaluator(),
        numFolds=2,
        foldCol="fold",
    ).fit(assign_folds(vectors, "id", 2))
    assert cv_model.bestModel.getMaxIter() == 3000
    assert cv_model.bestModel.copy().getWeights() == cv_model.bestModel.getWeights()


def test_stops_at_max_iter_without_converging(vectors):
    summary = LinearRegressor(maxIter=7).fit(vectors).summary
    assert (summary.n, summary.n_steps, summary.converged) == (100, 7, False)


@pytest.mark.parametrize("settings", [{"featuresCol": "a"}, {"labelCol": "features"}])
def test_rejects_invalid_column_types(vectors, settings):
    with pytest.raises(TypeError, match="must hold"):
        LinearRegressor(**settings).fit(vectors)


@pytest.mark.parametrize(
    "bad", [None, [1.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0]]
)
def test_handle_invalid_modes(spark, bad):
    df = create_local_df(
        spark, [(1, [1.0, 2.0]), (2, bad)], "id int, features array<double>"
    )
    model = LinearModel(weights=[10, 100, 1])
    with pytest.raises(PySparkException, match="not 2 finite numbers"):
        model.transform(df).collect()
    for mode, expected in [("skip", [(1, 211)]), ("keep", [(1, 211), (2, None)])]:
        scored_df = model.setParams(handleInvalid=mode).transform(df)
        assert_same_rows(scored_df.drop("features"), expected)


def test_fit_raises_on_null_label(spark):
    df = create_local_df(
        spark, [([1.0], 1.0), ([2.0], None)], "features array<double>, label double"
    )
    with pytest.raises(Exception, match="not a finite number"):
        LinearRegressor().fit(df)


def test_scores_sparse_and_null_ml_vectors(spark):
    df = spark.createDataFrame([(Vectors.sparse(3, {1: 2.0}),), (None,)], ["features"])
    scored_df = LinearModel(weights=[1, 5, 1, 1], handleInvalid="keep").transform(df)
    assert_same_rows(scored_df.select("prediction"), [(11,), (None,)])


@pytest.mark.parametrize("width", [3, 150])
def test_registered_sql_function_matches_model_predictions(spark, width):
    rng = np.random.RandomState(2)
    features = rng.randn(20, width)
    weights = rng.randn(width + 1)
    model = LinearModel(weights=weights.tolist())
    scored_df = model.transform(
        make_labelled_points(
            spark, features, features @ weights[:-1] + weights[-1]
        ).rows
    )
    for row in scored_df.selectExpr(
        "*", f"{model.register(spark)}(features) AS from_sql"
    ).collect():
        assert row.from_sql == row.prediction == pytest.approx(row.label)


def test_descent_diverges_on_unscaled_features_but_exact_solver_fits(spark):
    features = np.random.RandomState(3).randint(-200, 200, (997, 2))
    df = make_labelled_points(spark, features, features @ [11, -5] + 17).rows
    with pytest.raises(FitError, match="diverged"):
        LinearRegressor().fit(df)
    summary = LinearRegressor(solver="exact").fit(df).summary
    assert summary.weights == pytest.approx([11, -5, 17], rel=1e-12)
    assert summary.mse < 1e-20


def test_solve_is_numerically_stable_with_large_feature_offset(spark):
    offsets = np.random.RandomState(4).randint(0, 1000, (500, 1))
    weights = summarize_points(
        make_labelled_points(spark, offsets + 1e9, 3 * offsets[:, 0])
    ).solve()
    assert weights == pytest.approx([3, -3e9], rel=1e-7)


@pytest.mark.parametrize(
    "features",
    [
        [[1, 2]],
        [[1, 2], [3, 5]],
        [[x, 0.1] for x in range(500)],
        [[x, 0] for x in range(500)],
        [[x, 0.3 * x + 7] for x in range(500)],
    ],
    ids=["one row", "two rows", "constant", "zero", "collinear"],
)
def test_rank_deficient_features_have_no_unique_solution(spark, features):
    summary = summarize_points(
        make_labelled_points(spark, features, [2 * row[0] for row in features])
    )
    assert summary.solve() is None
    assert summary.mse(summary.solve_any()) < 1e-18


def test_detects_constant_feature_after_merging_many_batches():
    batch_summary = FitSummary.of(np.tile([0.1, 1, 2], (10_000, 1)))
    assert sum([batch_summary] * 10_000, FitSummary.empty(1)).solve() is None


def test_summary_does_not_depend_on_partitioning(columns):
    points = LabeledPoints.from_columns(columns, ["a", "b", "c"], "label")
    coalesced = summarize_points(LabeledPoints(points.rows.coalesce(1), 3))
    repartitioned = summarize_points(LabeledPoints(points.rows.repartition(70), 3))
    assert repartitioned.n == coalesced.n == 100
    assert repartitioned.solve() == pytest.approx(coalesced.solve(), rel=1e-10)


def test_scanning_solver_matches_summary_based_descent(columns):
    points = LabeledPoints.from_columns(columns, ["a", "b", "c"], "label")
    summary_fit = descent.descend(points, max_steps=4)
    scanning_fit = (
        LinearRegressor(solver="scanning", maxIter=4).fit(points.rows).summary
    )
    assert (*scanning_fit.weights, scanning_fit.mse) == pytest.approx(
        (*summary_fit.weights, summary_fit.mse)
    )


def test_descent_resumes_from_checkpointed_weights(columns, tmp_path):
    points = LabeledPoints.from_columns(columns, ["a", "b", "c"], "label")
    expected = descent.descend_with_progress(
        points, f"{tmp_path}/unbroken", 12
    ).collect()
    checkpoint_dir = f"{tmp_path}/resumed"
    assert (
        descent.descend_with_progress(points, checkpoint_dir, 7, save_every=5).count()
        == 8
    )
    for _ in range(2):
        assert_same_rows(
            descent.descend_with_progress(points, checkpoint_dir, 12, save_every=5),
            expected,
        )
    with pytest.raises(ValueError, match="another learning rate"):
        descent.descend_with_progress(points, checkpoint_dir, 20, learning_rate=0.2)
    with pytest.raises(ValueError, match="other rows"):
        filtered_points = LabeledPoints(points.rows.filter(col("label") > 0), 3)
        descent.descend_with_progress(filtered_points, checkpoint_dir, 20)
