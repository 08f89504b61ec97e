"""ML params shared by the regression and hashing stages."""

from __future__ import annotations

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, mode, raise_error, when

from tallyplane.functions.vectors import as_array, is_valid_vector


def declare_param(name: str, doc: str, converter) -> Param:
    """Declare a ``Param`` in a class body."""
    return Param(Params._dummy(), name, doc, typeConverter=converter)


class VectorStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base for stages that read a vector column. All state is stored in params, set by keyword."""

    numFeatures = declare_param(
        "numFeatures",
        "length of a usable vector; if unset, the commonest length in the training table",
        TypeConverters.toInt,
    )
    handleInvalid = declare_param(
        "handleInvalid",
        "what to do with a null, non-finite or wrong-length input: 'error' fails the job, 'skip' "
        "drops the row, and 'keep' leaves it out of training but keeps it, with a null result",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(handleInvalid="error")

    def setParams(self, **kwargs):
        """Set params by name and return the stage."""
        return self._set(**kwargs)

    def _dimension(self, dataset: DataFrame, col_name: str) -> int | None:
        vector = as_array(dataset, col_name)
        if self.isSet(self.numFeatures):
            return self.getOrDefault(self.numFeatures)
        return dataset.agg(mode(array_size(vector), deterministic=True)).first()[0]

    def _with_vector(
        self, dataset: DataFrame, col_name: str, dimension: int
    ) -> DataFrame:
        """Append the column as the array ``_vector``, applying the ``handleInvalid`` policy."""
        df = dataset.withColumn("_vector", as_array(dataset, col_name))
        error_msg = (
            f"Column {col_name} holds a vector that is not {dimension} finite numbers"
        )
        return self._checked(
            df, "_vector", is_valid_vector("_vector", dimension), error_msg
        )

    def _checked(
        self, df: DataFrame, col_name: str, is_valid: Column, error_msg: str
    ) -> DataFrame:
        if self._policy() == "skip":
            return df.filter(is_valid)
        on_invalid = raise_error(error_msg) if self._policy() == "error" else None
        return df.withColumn(
            col_name, when(is_valid, col(col_name)).otherwise(on_invalid)
        )

    def _policy(self) -> str:
        policy = self.getOrDefault(self.handleInvalid)
        if policy not in ("error", "skip", "keep"):
            raise ValueError(
                f"handleInvalid must be 'error', 'skip' or 'keep', not {policy!r}"
            )
        return policy
