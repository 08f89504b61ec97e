"""Full-batch gradient descent on the mean squared error, starting from zero weights.

A single pass summarizes the table (see ``least_squares``), and that summary gives the exact
full-batch gradient at every step, so a run of thousands of steps needs only one scan. The summary
size is quadratic in the number of features, so with thousands of features callers can opt for one
Spark aggregation per step instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallyplane import files
from tallyplane.operators.least_squares import (
    FitSummary,
    LabeledPoints,
    compute_mse_gradient,
    mean_squared_error,
    summarize_points,
)
from tallyplane.workspace import materialize, create_local_df

# Default gradient descent hyperparameters.
LEARNING_RATE = 0.1
CONVERGENCE_TOLERANCE = 1e-5
MAX_STEPS = 100_000

_PROGRESS_SCHEMA = (
    "step_no int, weights array<double>, mse double, learning_rate double, n bigint"
)


class FitError(ValueError):
    """Raised when a model cannot be fitted to the ``n`` valid rows."""

    def __init__(self, message: str, n: int):
        super().__init__(message)
        self.n = n


@dataclass(frozen=True)
class FitResult:
    """The result of fitting a model to ``n`` rows."""

    weights: tuple[float, ...]
    n: int
    n_steps: int
    converged: bool
    mse: float


class _FullScanLoss:
    """Compute the same MSE and gradient as ``FitSummary``, scanning the points on every call."""

    def __init__(self, points: LabeledPoints):
        materialized_df = materialize(points.rows.select("features", "label"))
        self._points = LabeledPoints(materialized_df, points.dimension)
        self.n = materialized_df.count()
        self.n_weights = points.dimension + 1

    def mse(self, weights: np.ndarray) -> float:
        return mean_squared_error(self._points, weights).first().mse

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        rows = sorted(compute_mse_gradient(self._points, weights).collect())
        return np.array([row.gradient for row in rows])


def _steps(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    learning_rate: float,
) -> Iterator[np.ndarray]:
    """Yield the weights after each gradient step, stopping only if they overflow."""
    if not 0 < learning_rate < np.inf:
        raise ValueError("The learning rate must be positive")
    while True:
        weights = weights - learning_rate * gradient_fn(weights)
        if not np.isfinite(weights).all():
            return
        yield weights


@np.errstate(over="ignore", invalid="ignore")
def descend(
    points: LabeledPoints,
    learning_rate: float = LEARNING_RATE,
    stopping_length: float = CONVERGENCE_TOLERANCE,
    max_steps: int = MAX_STEPS,
    scan_each_step: bool = False,
) -> FitResult:
    """Run gradient descent until the update norm is at most ``stopping_length``.

    Stops after ``max_steps`` even if it has not converged. Raises ``FitError`` if there are no
    points or the weights overflow.
    """
    loss = _FullScanLoss(points) if scan_each_step else summarize_points(points)
    if loss.n == 0:
        raise FitError("There is no usable row to train on", 0)

    weights = np.zeros(loss.n_weights)
    n_steps = 0
    converged = False
    steps = _steps(loss.gradient, weights, learning_rate)
    while not converged and n_steps < max_steps:
        prev_weights, weights = weights, next(steps, None)
        if weights is None:
            raise FitError(
                "Descent diverged; lower the rate or use the exact solver", loss.n
            )
        n_steps += 1
        converged = bool(np.linalg.norm(weights - prev_weights) <= stopping_length)
    return FitResult(
        tuple(weights.tolist()), loss.n, n_steps, converged, loss.mse(weights)
    )


def solve_closed_form(summary: FitSummary) -> FitResult:
    """Return the exact least-squares solution. Raises ``FitError`` if it is not unique."""
    weights, mse = summary.best_fit()
    if weights is None:
        raise FitError("The rows do not determine a unique set of weights", summary.n)
    return FitResult(tuple(weights.tolist()), summary.n, 0, True, mse)


@np.errstate(over="ignore", invalid="ignore")
def compare_rates(
    points: LabeledPoints, rates: Sequence[float], n_steps: int
) -> DataFrame:
    """Run ``n_steps`` at each ``learning_rate`` and report ``diverged``, ``weights`` and ``mse``.

    A run has diverged if it overflowed or its final MSE exceeds its initial MSE; its ``weights``
    and ``mse`` are then null. Returns an empty DataFrame if there are no points.
    """
    summary = summarize_points(points)
    init_weights = np.zeros(summary.n_weights)
    runs = []
    for rate in rates if summary.n else ():
        weights = next(
            islice(_steps(summary.gradient, init_weights, rate), n_steps - 1, None),
            None,
        )
        if (
            weights is not None
            and summary.mse(weights) <= summary.mse(init_weights) < np.inf
        ):
            runs.append((float(rate), False, weights.tolist(), summary.mse(weights)))
        else:
            runs.append((float(rate), True, None, None))
    schema = "learning_rate double, diverged boolean, weights array<double>, mse double"
    return create_local_df(points.rows.sparkSession, runs, schema)


@np.errstate(over="ignore", invalid="ignore")
def descend_with_progress(
    points: LabeledPoints,
    progress_path: str,
    n_steps: int,
    learning_rate: float = LEARNING_RATE,
    save_every: int = 100,
) -> DataFrame:
    """Run gradient descent up to step ``n_steps``, resuming from the last checkpoint if any.

    Records every step and returns the saved ``step_no``, ``weights`` and ``mse`` from step 0. The
    weights and MSE are null after an overflow. Each checkpoint appends a single file, so an
    interrupted run loses only its unsaved steps.
    """
    if n_steps < 1 or save_every < 1:
        raise ValueError("n_steps and save_every must be positive")
    spark = points.rows.sparkSession
    summary = summarize_points(points)
    if summary.n == 0:
        return create_local_df(spark, [], _PROGRESS_SCHEMA).select(
            "step_no", "weights", "mse"
        )

    def read_progress() -> DataFrame:
        return spark.read.schema(_PROGRESS_SCHEMA).parquet(progress_path)

    def build_progress_row(step_no: int, weights: np.ndarray | None) -> tuple:
        weight_list = None if weights is None else weights.tolist()
        return (
            step_no,
            weight_list,
            summary.mse(weights),
            float(learning_rate),
            summary.n,
        )

    has_checkpoint = files.exists(spark, progress_path)
    checkpoint = (
        read_progress().orderBy(desc("step_no")).first() if has_checkpoint else None
    )
    if checkpoint is None:
        last_step = 0
        init_weights = np.zeros(summary.n_weights)
        pending_rows = [build_progress_row(0, init_weights)]
    elif (checkpoint.learning_rate, checkpoint.n) != (learning_rate, summary.n):
        raise ValueError(
            f"{progress_path} records a run with another learning rate or other rows"
        )
    else:
        last_step = checkpoint.step_no
        init_weights = np.array(checkpoint.weights or [np.nan] * summary.n_weights)
        pending_rows = []

    steps = _steps(summary.gradient, init_weights, learning_rate)
    for step_no in range(last_step + 1, n_steps + 1):
        pending_rows.append(build_progress_row(step_no, next(steps, None)))
        if step_no % save_every == 0 or step_no == n_steps:
            batch_df = create_local_df(spark, pending_rows, _PROGRESS_SCHEMA)
            batch_df.coalesce(1).write.parquet(progress_path, mode="append")
            pending_rows = []
    return read_progress().select("step_no", "weights", "mse")
