"""Spark ML Estimator and Model for linear regression with an intercept."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasTol,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyplane.functions.fields import is_finite, quote_name
from tallyplane.functions.vectors import (
    as_double,
    linear_prediction,
    linear_prediction_sql,
)
from tallyplane.ml.params import VectorStage, declare_param
from tallyplane.operators import descent
from tallyplane.operators.descent import FitResult, FitError
from tallyplane.operators.least_squares import LabeledPoints, summarize_points


class _RegressionStage(
    VectorStage, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasTol, HasMaxIter
):
    learningRate = declare_param(
        "learningRate", "step size of the descent", TypeConverters.toFloat
    )
    solver = declare_param(
        "solver",
        "'descent' for gradient descent on a summary of the table, 'scanning' for the same steps "
        "with a scan each, which suits thousands of features, or 'exact' for least squares",
        TypeConverters.toString,
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(
            solver="descent",
            learningRate=descent.LEARNING_RATE,
            tol=descent.CONVERGENCE_TOLERANCE,
            maxIter=descent.MAX_STEPS,
        )
        self._set(**kwargs)

    def getLearningRate(self) -> float:
        """Return the gradient descent step size."""
        return self.getOrDefault(self.learningRate)

    def setFeaturesCol(self, value: str):
        """Set ``featuresCol`` and return the stage."""
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str):
        """Set ``labelCol`` and return the stage."""
        return self._set(labelCol=value)

    def setPredictionCol(self, value: str):
        """Set ``predictionCol`` and return the stage."""
        return self._set(predictionCol=value)

    def setLearningRate(self, value: float):
        """Set ``learningRate`` and return the stage."""
        return self._set(learningRate=value)

    def setTol(self, value: float):
        """Set ``tol`` and return the stage."""
        return self._set(tol=value)


class LinearRegressor(_RegressionStage, Estimator):
    """Regresses ``labelCol`` on ``featuresCol``, which holds ML vectors or numeric arrays.

    Gradient descent starts from zero weights and stops once the norm of an update is at most
    ``tol``, or after ``maxIter`` iterations. No feature scaling or regularization is applied.
    ``fit`` raises ``TypeError`` for columns of the wrong type, and ``FitError`` if there are no
    valid rows, gradient descent diverges, or the exact solution is not unique.
    """

    def _fit(self, dataset: DataFrame) -> LinearModel:
        solver = self.getOrDefault(self.solver)
        if solver not in ("descent", "scanning", "exact"):
            raise ValueError(
                f"solver must be 'descent', 'scanning' or 'exact', not {solver!r}"
            )
        points = self._training_points(dataset)
        if solver == "exact":
            fit_result = descent.solve_closed_form(summarize_points(points))
        else:
            hyperparams = self.getLearningRate(), self.getTol(), self.getMaxIter()
            fit_result = descent.descend(
                points, *hyperparams, scan_each_step=solver == "scanning"
            )
        model = self._copyValues(LinearModel(weights=fit_result.weights))
        model.summary = fit_result
        return model

    def _training_points(self, dataset: DataFrame) -> LabeledPoints:
        features_col = self.getFeaturesCol()
        label_col = self.getLabelCol()
        df = dataset.withColumn("_label", as_double(dataset, label_col))
        dimension = self._dimension(df, features_col)
        if dimension is None:
            raise FitError("There is no usable row to train on", 0)
        if self._policy() != "error":
            return LabeledPoints.from_vectors(
                dataset, features_col, label_col, dimension
            )
        error_msg = f"Column {label_col} holds a label that is not a finite number"
        df = self._checked(df, "_label", is_finite(col("_label")), error_msg)
        df = self._with_vector(df, features_col, dimension)
        return LabeledPoints(
            df.selectExpr("_vector AS features", "_label AS label"), dimension
        )


class LinearModel(_RegressionStage, Model):
    """Appends ``predictionCol``. Needs no label column and can be built directly from ``weights``.

    A model returned by ``fit`` exposes its training results in ``summary``, which is not persisted.
    """

    weights = declare_param(
        "weights", "the slopes, then the intercept", TypeConverters.toListFloat
    )
    summary: FitResult | None = None

    def getWeights(self) -> list[float]:
        """Return one coefficient per feature, followed by the intercept."""
        return self.getOrDefault(self.weights)

    def register(self, spark: SparkSession, name: str | None = None) -> str:
        """Make the model a SQL function of an ``array<double>``, and return the function's name.

        The name defaults to one that is unique to this model. The function is plain SQL, which
        Spark inlines and compiles; it gives null for an unusable vector.
        """
        name = name or f"{self.uid}_predict"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quote_name(name)}(features ARRAY<DOUBLE>)"
            f" RETURNS DOUBLE RETURN {linear_prediction_sql('features', self.getWeights())}"
        )
        return name

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.getWeights()
        df = self._with_vector(dataset, self.getFeaturesCol(), len(weights) - 1)
        return df.withColumn(
            self.getPredictionCol(), linear_prediction("_vector", weights)
        ).drop("_vector")
