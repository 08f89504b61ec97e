"""Expressions over vectors held as ``array<double>``.

Short vectors are spelled out entry by entry, which Spark compiles and runs about ten times faster
than its interpreted array functions. Long ones use those functions, as their code would be too big.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, sqrt, when
from pyspark.sql.types import ArrayType, NumericType

from tallyplane.functions.fields import quote_name

MAX_UNROLLED_DIMENSION = 32


def as_array(df: DataFrame, col_name: str) -> Column:
    """A column of ML vectors or of numeric arrays as ``array<double>``; other types are refused."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, VectorUDT):
        column = col(quote_name(col_name))
        return when(column.isNotNull(), vector_to_array(column))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return col(quote_name(col_name)).cast("array<double>")
    raise TypeError(
        f"Column {col_name} must hold vectors of numbers, not {data_type.simpleString()}"
    )


def as_double(df: DataFrame, col_name: str) -> Column:
    """Cast a numeric column to ``double``. Other types raise ``TypeError``."""
    data_type = df.schema[col_name].dataType
    if not isinstance(data_type, NumericType):
        raise TypeError(
            f"Column {col_name} must hold numbers, not {data_type.simpleString()}"
        )
    return col(quote_name(col_name)).cast("double")


def assemble_vector(df: DataFrame, input_cols: Sequence[str]) -> Column:
    """Combine scalar numeric columns into one vector column."""
    return F.array(*[as_double(df, col_name) for col_name in input_cols]).cast(
        "array<double>"
    )


def unpack_vector(col_name: str, output_cols: Sequence[str]) -> list[Column]:
    """Split a vector column into one named column per element."""
    return [
        get(col_name, index).alias(alias) for index, alias in enumerate(output_cols)
    ]


def is_valid_vector(col_name: str, dimension: int) -> Column:
    """Return whether a vector contains exactly ``dimension`` finite numbers. Never null."""
    return expr(_is_valid_vector_sql(quote_name(col_name), dimension))


def vector_literal(values: Sequence[float]) -> Column:
    """Create a literal vector column from finite numbers."""
    return expr(_vector_sql(values))


def linear_prediction_sql(col_name: str, weights: Sequence[float]) -> str:
    """Build SQL for a linear model's prediction (intercept last); null for invalid vectors."""
    vector = quote_name(col_name)
    *coefficients, intercept = weights
    total = " + ".join([*_product_terms(vector, coefficients), _double_sql(intercept)])
    return (
        f"CASE WHEN {_is_valid_vector_sql(vector, len(coefficients))} THEN {total} END"
    )


def linear_prediction(col_name: str, weights: Sequence[float]) -> Column:
    """Return a linear model's prediction (intercept last); null for invalid vectors."""
    return expr(linear_prediction_sql(col_name, weights))


def dot(col_name: str, weights: Sequence[float]) -> Column:
    """Return the dot product of each valid vector with constant weights, summed left to right."""
    return expr(" + ".join(_product_terms(quote_name(col_name), weights)))


def length(col_name: str, dimension: int) -> Column:
    """Return the Euclidean (L2) norm of a column of valid vectors."""
    vector = quote_name(col_name)
    if dimension <= MAX_UNROLLED_DIMENSION:
        total = " + ".join(f"pow(get({vector}, {i}), 2)" for i in range(dimension))
    else:
        total = f"aggregate({vector}, 0D, (_total, _x) -> _total + _x * _x)"
    return sqrt(expr(total))


def distance(left_col: str, right_col: str, dimension: int) -> Column:
    """Return the Euclidean distance between two valid vectors; null if either is null."""
    left = quote_name(left_col)
    right = quote_name(right_col)
    if dimension <= MAX_UNROLLED_DIMENSION:
        squared_diffs = (
            f"pow(get({left}, {i}) - get({right}, {i}), 2)" for i in range(dimension)
        )
        total = " + ".join(squared_diffs)
    else:
        total = _sum_sql(f"zip_with({left}, {right}, (_a, _b) -> pow(_a - _b, 2))")
    return sqrt(expr(total))


def _product_terms(vector: str, weights: Sequence[float]) -> list[str]:
    if len(weights) <= MAX_UNROLLED_DIMENSION:
        return [
            f"{_double_sql(weight)} * get({vector}, {i})"
            for i, weight in enumerate(weights)
        ]
    return [
        _sum_sql(f"zip_with({vector}, {_vector_sql(weights)}, (_x, _w) -> _w * _x)")
    ]


def _is_valid_vector_sql(vector: str, dimension: int) -> str:
    # NaN sorts above infinity, so array_max detects both. array_contains returns null rather than
    # false for an array with a null element, so those arrays are rejected too.
    return (
        f"coalesce(size({vector}) = {dimension}"
        f" AND coalesce(array_max({vector}), 0) < double('inf')"
        f" AND NOT array_contains({vector}, double('-inf')), false)"
    )


def _double_sql(value: float) -> str:
    return f"{float(value)!r}D"


def _vector_sql(values: Sequence[float]) -> str:
    return f"CAST(array({', '.join(map(_double_sql, values))}) AS array<double>)"


def _sum_sql(array: str) -> str:
    return f"aggregate({array}, 0D, (_total, _term) -> _total + _term)"
