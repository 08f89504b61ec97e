"""Single-pass linear least squares.

A table of features and labels is reduced to the triangular factor ``R`` of its design matrix
``[features, 1, label]`` by tall-skinny QR (Demmel et al., 2012). ``R`` has one row per column, is
mergeable across partitions, and gives the exact error and gradient for any weights. Unlike the
normal equations, it stays numerically stable on unscaled features and near-perfect fits.

A row with very large values would dominate a shared factor and make its columns appear collinear.
Rows are therefore reduced separately by order of magnitude and combined only in a final step with
full pivoting.

Weights always list the feature coefficients first and the intercept last.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    lit,
    posexplode,
    regr_intercept,
    regr_slope,
    spark_partition_id,
)

from tallyplane.functions.fields import is_finite
from tallyplane.functions.matrices import to_list_array, to_matrix
from tallyplane.functions.vectors import (
    as_array,
    as_double,
    assemble_vector,
    is_valid_vector,
    linear_prediction,
)
from tallyplane.workspace import create_local_df

FACTOR_SCHEMA = "part int, n bigint, row array<double>, magnitude int"
# Maximum number of merge tasks. Fewer are used if their output would exceed _MERGED_NUMBERS values.
_MERGE_TASKS = 64
_MERGED_NUMBERS = 1 << 21
# Rows are grouped by the binary exponent of their largest feature, in bins of this width.
_MAGNITUDE_BITS = 12
# Factor entries below this fraction of their column's maximum are treated as rounding noise.
_NOISE = 1e-13
# Columns are treated as linearly dependent if the scaled factor's ratio of smallest to largest
# singular value is below this. Rounding error alone reaches about 1e-12 after ten million rows.
_RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LabeledPoints:
    """Rows with ``features`` of exactly ``dimension`` finite numbers and a finite ``label``."""

    rows: DataFrame
    dimension: int

    @classmethod
    def from_vectors(
        cls,
        df: DataFrame,
        features_col: str,
        label_col: str,
        dimension: int,
        keep: Sequence[str] = (),
    ) -> LabeledPoints:
        """Build from a vector column, dropping invalid rows and retaining the ``keep`` columns."""
        return cls._usable(df, as_array(df, features_col), label_col, dimension, keep)

    @classmethod
    def from_columns(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        keep: Sequence[str] = (),
    ) -> LabeledPoints:
        """Build from one numeric column per feature, dropping invalid rows."""
        return cls._usable(
            df, assemble_vector(df, feature_cols), label_col, len(feature_cols), keep
        )

    @classmethod
    def _usable(
        cls,
        df: DataFrame,
        features: Column,
        label_col: str,
        dimension: int,
        keep: Sequence[str],
    ) -> LabeledPoints:
        label = as_double(df, label_col)
        labeled_df = df.select(*keep, features.alias("features"), label.alias("label"))
        is_valid = is_valid_vector("features", dimension) & is_finite(col("label"))
        return cls(labeled_df.filter(is_valid), dimension)


def build_design_row() -> Column:
    """Build a design matrix row from a point's features, a constant 1 and its label."""
    return concat("features", array(lit(1.0), "label"))


@dataclass(frozen=True, eq=False)
class FitSummary:
    """Sufficient statistics for a least-squares fit to ``n`` points."""

    n: int
    n_weights: int
    factors: dict[int, np.ndarray]

    @classmethod
    def empty(cls, dimension: int) -> FitSummary:
        """Return an empty summary."""
        return cls(0, dimension + 1, {})

    @classmethod
    def of(
        cls,
        rows: np.ndarray,
        n: int | None = None,
        magnitudes: np.ndarray | None = None,
    ) -> FitSummary:
        """Build a summary from design rows, or from factor rows with their count and magnitudes."""
        if magnitudes is None:
            magnitudes = (
                np.frexp(np.abs(rows[:, :-1]).max(axis=1))[1] // _MAGNITUDE_BITS
            )
        factors = {
            magnitude: rows[magnitudes == magnitude]
            for magnitude in np.unique(magnitudes).tolist()
        }
        return cls(len(rows) if n is None else n, rows.shape[1] - 1, factors)

    @cached_property
    def factor(self) -> np.ndarray:
        """The factors of all magnitude groups, stacked vertically."""
        return np.vstack([np.zeros((0, self.n_weights + 1)), *self.factors.values()])

    def __add__(self, other: FitSummary) -> FitSummary:
        factors = dict(self.factors)
        for magnitude, rows in other.factors.items():
            factor = np.linalg.qr(
                np.vstack([factors.get(magnitude, rows[:0]), rows]), mode="r"
            )
            factor[np.abs(factor) < _NOISE * np.abs(factor).max(axis=0)] = 0
            factors[magnitude] = factor
        return FitSummary(self.n + other.n, self.n_weights, factors)

    def mse(self, weights: np.ndarray | None) -> float | None:
        """Return the mean squared error, or None if there are no weights or no points."""
        if weights is None or self.n == 0:
            return None
        residuals = self._residuals(weights)
        return float(residuals @ residuals) / self.n

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean squared error at ``weights``."""
        return self._residuals(weights) @ self.factor[:, :-1] * (2 / self.n)

    def solve(self) -> np.ndarray | None:
        """Return the least-squares weights, or None if they are not unique."""
        return self.best_fit()[0]

    def best_fit(self) -> tuple[np.ndarray, float] | tuple[None, None]:
        """Return the least-squares weights and their MSE, or ``(None, None)`` if not unique."""
        if not self._has_full_rank():
            return None, None
        weights, squared_error = _solve_with_pivots(self.factor)
        return weights, squared_error / self.n

    def solve_any(self) -> np.ndarray:
        """Return least-squares weights, using the column-scaled minimum-norm solution if needed."""
        if (weights := self.solve()) is not None:
            return weights
        if self.n == 0 or not np.isfinite(self.factor).all():
            return np.zeros(self.n_weights)
        design = self.factor[:, :-1]
        scale = _column_scale(self.factor[:, :-1])
        return (
            np.linalg.lstsq(design / scale, self.factor[:, -1], _RANK_TOLERANCE)[0]
            / scale
        )

    def _residuals(self, weights: np.ndarray) -> np.ndarray:
        return self.factor[:, :-1] @ weights - self.factor[:, -1]

    def _has_full_rank(self) -> bool:
        """Return whether the design matrix has full column rank.

        Scaling rows and columns preserves the rank and keeps any magnitude group from dominating.
        """
        if self.n < self.n_weights or not np.isfinite(self.factor).all():
            return False
        design = np.vstack(
            [
                np.ldexp(rows[:, :-1], -_MAGNITUDE_BITS * magnitude)
                for magnitude, rows in self.factors.items()
            ]
        )
        rank = np.linalg.matrix_rank(
            design / _column_scale(design), rtol=_RANK_TOLERANCE
        )
        return rank == self.n_weights


def _column_scale(matrix: np.ndarray) -> np.ndarray:
    max_abs = np.abs(matrix).max(axis=0)
    return np.where(max_abs > 0, max_abs, 1)


def _solve_with_pivots(rows: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the least-squares weights and sum of squared errors for full-rank design rows.

    Each Householder step pivots on the largest remaining entry, which keeps every row's rounding
    error small relative to that row (Cox and Higham, 1998).
    """
    matrix, n_weights = rows.copy(), rows.shape[1] - 1
    permutation = np.arange(n_weights)
    for step in range(n_weights):
        submatrix = matrix[step:, step:]
        pivot_row, pivot_col = np.add(
            divmod(np.abs(submatrix[:, :-1]).argmax(), n_weights - step), step
        )
        matrix[[step, pivot_row]] = matrix[[pivot_row, step]]
        matrix[:, [step, pivot_col]] = matrix[:, [pivot_col, step]]
        permutation[[step, pivot_col]] = permutation[[pivot_col, step]]
        reflector = submatrix[:, 0] / submatrix[0, 0]
        reflector[0] += np.linalg.norm(reflector)
        submatrix -= np.outer(
            reflector, 2 / (reflector @ reflector) * reflector @ submatrix
        )
    weights = np.empty(n_weights)
    weights[permutation] = np.linalg.solve(
        np.triu(matrix[:n_weights, :n_weights]), matrix[:n_weights, -1]
    )
    return weights, float(matrix[n_weights:, -1] @ matrix[n_weights:, -1])


def compute_partition_factors(
    points: LabeledPoints, part: Column | None = None
) -> DataFrame:
    """Reduce each partition to its ``R`` factor rows, grouped by the integer key ``part``."""
    design_df = points.rows.select(
        (lit(0) if part is None else part).cast("int").alias("part"),
        lit(1).cast("bigint").alias("n"),
        build_design_row().alias("row"),
    )
    return design_df.mapInArrow(
        partial(_reduce_batches, points.dimension), FACTOR_SCHEMA
    )


def merge_factors(factors_df: DataFrame, dimension: int) -> DataFrame:
    """Merge per-partition factors into a bounded number of factors per ``part``."""
    n_tasks = min(max(_MERGED_NUMBERS // (dimension + 2) ** 2, 1), _MERGE_TASKS)
    # Keep each partition's rows together: mixing rows from two task attempts after a retry would
    # produce an inconsistent factor.
    repartitioned_df = factors_df.withColumn(
        "merger", spark_partition_id() % n_tasks
    ).repartition("merger")
    return repartitioned_df.drop("merger").mapInArrow(
        partial(_reduce_batches, dimension), FACTOR_SCHEMA
    )


def collect_summaries(factors_df: DataFrame, dimension: int) -> dict[int, FitSummary]:
    """Collect merged factors into one summary per ``part``; missing parts default to empty."""
    return _summarize_batches(dimension, factors_df.toArrow().to_batches())


def summarize_parts(points: LabeledPoints, part: Column) -> dict[int, FitSummary]:
    """Compute one summary per value of a low-cardinality ``part``, such as a fold, in one pass."""
    merged_df = merge_factors(compute_partition_factors(points, part), points.dimension)
    return collect_summaries(merged_df, points.dimension)


def summarize_points(points: LabeledPoints) -> FitSummary:
    """Compute a single summary of all points."""
    return summarize_parts(points, lit(0))[0]


def _summarize_batches(
    dimension: int, batches: Iterable[pa.RecordBatch]
) -> dict[int, FitSummary]:
    summaries = defaultdict(partial(FitSummary.empty, dimension))
    for batch in batches:
        parts = batch["part"].to_numpy()
        counts = batch["n"].to_numpy()
        matrix = to_matrix(batch["row"], dimension + 2)
        is_reduced = "magnitude" in batch.schema.names
        for part in np.unique(parts).tolist():
            mask = parts == part
            magnitudes = batch["magnitude"].to_numpy()[mask] if is_reduced else None
            summaries[part] += FitSummary.of(
                matrix[mask], int(counts[mask].sum()), magnitudes
            )
    return summaries


def _reduce_batches(
    dimension: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part, summary in _summarize_batches(dimension, batches).items():
        magnitudes = [
            magnitude for magnitude, rows in summary.factors.items() for _ in rows
        ]
        yield pa.record_batch(
            {
                "part": pa.array([part] * len(magnitudes), pa.int32()),
                "n": pa.array([summary.n] + [0] * (len(magnitudes) - 1), pa.int64()),
                "row": to_list_array(summary.factor),
                "magnitude": pa.array(magnitudes, pa.int32()),
            }
        )


def mean_squared_error(points: LabeledPoints, weights: Sequence[float]) -> DataFrame:
    """Return a single row with the count ``n`` and the ``mse`` of the given weights."""
    residuals_df = points.rows.select(_residual(weights))
    return residuals_df.agg(
        count("*").alias("n"), avg(F.pow("residual", 2)).alias("mse")
    )


def compute_mse_gradient(points: LabeledPoints, weights: Sequence[float]) -> DataFrame:
    """Return the MSE ``gradient`` at ``weights`` and the count ``n`` per 1-based ``weight_no``."""
    inputs = concat("features", array(lit(1.0)))
    terms_df = (
        points.rows.select("features", _residual(weights))
        .select("residual", posexplode(inputs).alias("slot", "input"))
        .select("slot", (2 * col("input") * col("residual")).alias("term"))
    )
    placeholder_rows = [(i, None) for i in range(len(weights))]
    return (
        terms_df.union(
            create_local_df(
                terms_df.sparkSession, placeholder_rows, "slot int, term double"
            )
        )
        .groupBy((col("slot") + 1).alias("weight_no"))
        .agg(avg("term").alias("gradient"), count("term").alias("n"))
    )


def _residual(weights: Sequence[float]) -> Column:
    return (linear_prediction("features", weights) - col("label")).alias("residual")


def fit_line_per_group(
    df: DataFrame, keys: Sequence[str], x_col: str, y_col: str, min_rows: int = 2
) -> DataFrame:
    """Fit a simple linear regression per group, returning ``n``, ``slope`` and ``intercept``.

    Groups with fewer than ``min_rows`` valid rows or a constant ``x`` are dropped.
    """
    x, y = as_double(df, x_col), as_double(df, y_col)
    fits_df = (
        df.filter(is_finite(x) & is_finite(y))
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            (F.min(x) < F.max(x)).alias("_varies"),
        )
    )
    return fits_df.filter((col("n") >= min_rows) & col("_varies")).drop("_varies")
