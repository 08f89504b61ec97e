"""Estimators and models compatible with ``pyspark.ml`` pipelines, tuning and persistence."""

from tallyplane.ml.hashing import (
    HyperplaneHasher,
    HyperplaneModel,
    SparseHyperplaneHasher,
)
from tallyplane.ml.regression import LinearModel, LinearRegressor

__all__ = [
    "HyperplaneHasher",
    "HyperplaneModel",
    "LinearModel",
    "LinearRegressor",
    "SparseHyperplaneHasher",
]
