"""Random-hyperplane LSH stages for Spark ML, with the same search API as Spark's built-in LSH.

Two vectors are a candidate pair if their hashes match on all planes of at least one band. If the
input already contains ``outputCol``, searches reuse those hashes instead of recomputing them.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.linalg import SparseVector, Vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, struct, zip_with

from tallyplane.functions import sparse
from tallyplane.functions.fields import quote_name
from tallyplane.functions.hyperplanes import MAX_BAND_PLANES, Hyperplanes
from tallyplane.functions.sparse import SparseHyperplanes
from tallyplane.functions.vectors import distance, vector_literal
from tallyplane.ml.params import VectorStage, declare_param
from tallyplane.operators.joins import lookup_join
from tallyplane.operators.neighbors import symmetrize_pairs, similarity_join
from tallyplane.operators.ranking import top_k_rows, with_row_ids
from tallyplane.operators.sparse_neighbors import sparse_similarity_join
from tallyplane.workspace import materialize, create_local_df

QueryVector = Vector | Sequence[float]


class _HashingStage(VectorStage, HasInputCol, HasOutputCol, HasSeed):
    numHashTables = declare_param(
        "numHashTables",
        "number of bands; more of them find more pairs",
        TypeConverters.toInt,
    )
    bitsPerTable = declare_param(
        "bitsPerTable",
        "planes per band; more of them make buckets smaller",
        TypeConverters.toInt,
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(
            inputCol="features",
            outputCol="signature",
            numHashTables=1,
            bitsPerTable=1,
            seed=0,
        )
        self._set(**kwargs)

    def getNumHashTables(self) -> int:
        """Return the number of LSH bands."""
        return self.getOrDefault(self.numHashTables)

    def getBitsPerTable(self) -> int:
        """Return the number of hyperplanes per band."""
        return self.getOrDefault(self.bitsPerTable)

    def setInputCol(self, value: str):
        """Set ``inputCol`` and return the stage."""
        return self._set(inputCol=value)

    def setOutputCol(self, value: str):
        """Set ``outputCol`` and return the stage."""
        return self._set(outputCol=value)


class HyperplaneHasher(_HashingStage, Estimator):
    """Generates seeded random hyperplanes with entries of 1 or -1.

    The training data is only used to infer the vector dimension.
    """

    def setNumHashTables(self, value: int):
        """Set ``numHashTables`` and return the stage."""
        return self._set(numHashTables=value)

    def setBitsPerTable(self, value: int):
        """Set ``bitsPerTable`` and return the stage."""
        return self._set(bitsPerTable=value)

    def setSeed(self, value: int):
        """Set ``seed`` and return the stage."""
        return self._set(seed=value)

    def _fit(self, dataset: DataFrame) -> HyperplaneModel:
        dimension = self._dimension(dataset, self.getInputCol())
        if not dimension:
            raise ValueError(
                "The table does not reveal the vectors' length; set numFeatures"
            )
        shape = self.getNumHashTables(), self.getBitsPerTable()
        planes = Hyperplanes.draw(dimension, *shape, seed=self.getSeed())
        return self._copyValues(HyperplaneModel.from_planes(planes))


class _SimilaritySearchStage(_HashingStage, Transformer):
    """Appends ``outputCol``, an array of one hash per plane, and provides similarity search."""

    @abstractmethod
    def getPlanes(self) -> Hyperplanes | SparseHyperplanes:
        """Return the hyperplanes used for hashing."""

    @abstractmethod
    def _vectors(self, dataset: DataFrame) -> DataFrame:
        """Append ``_vector``: the input column converted for hashing, or null if invalid."""

    @abstractmethod
    def _measure(
        self, df: DataFrame, key: QueryVector, dist_col: str
    ) -> tuple[DataFrame, list[int]]:
        """Return ``df`` with the distance from ``_vector`` to ``key``, and the key's buckets."""

    @abstractmethod
    def _join(
        self, left: DataFrame, right: DataFrame | None, threshold: float
    ) -> DataFrame:
        """Run a similarity join on DataFrames with ``id``, ``vector`` and ``signature`` columns."""

    def approxNearestNeighbors(
        self,
        dataset: DataFrame,
        key: QueryVector,
        numNearestNeighbors: int,
        distCol: str = "distCol",
        tieBreakCols: Sequence[str] = (),
    ) -> DataFrame:
        """Return the candidates nearest to ``key``, with their Euclidean distance.

        The result may have fewer than ``numNearestNeighbors`` rows.
        """
        df, key_buckets = self._measure(self._vectors(dataset), key, distCol)
        buckets = self.getPlanes().buckets_of(self._signature(dataset))
        band_matches = zip_with(buckets, lit(key_buckets), lambda x, y: x == y)
        candidates = df.filter(
            col("_vector").isNotNull() & array_contains(band_matches, True)
        )
        return top_k_rows(
            candidates.drop("_vector"), [distCol, *tieBreakCols], numNearestNeighbors
        )

    def approxSimilarityJoin(
        self,
        datasetA: DataFrame,
        datasetB: DataFrame,
        threshold: float,
        distCol: str = "distCol",
    ) -> DataFrame:
        """Return candidate pairs strictly within ``threshold``, as two row structs and a distance.

        If the inputs already have ids, call ``similarity_join`` directly to avoid a
        materialization and two joins.
        """

        def materialize_with_ids(dataset: DataFrame) -> DataFrame:
            df = self._vectors(dataset.withColumn("_row", struct("*"))).dropna(
                subset="_vector"
            )
            hashed_df = df.select("_row", "_vector", self._signature(dataset))
            return materialize(
                with_row_ids(hashed_df.toDF("row", "vector", "signature"), "id")
            )

        left = materialize_with_ids(datasetA)
        right = left if datasetB is datasetA else materialize_with_ids(datasetB)
        pairs = self._join(
            left.drop("row"), None if right is left else right.drop("row"), threshold
        )
        pairs = materialize(pairs)
        pairs = lookup_join(
            pairs, left.select("id", "row").toDF("left_id", "datasetA"), ["left_id"]
        )
        pairs = lookup_join(
            pairs, right.select("id", "row").toDF("right_id", "datasetB"), ["right_id"]
        )
        return pairs.select("datasetA", "datasetB", col("distance").alias(distCol))

    def _signature(self, dataset: DataFrame) -> Column:
        if self.getOutputCol() in dataset.columns:
            return col(quote_name(self.getOutputCol()))
        return self.getPlanes().signature(col("_vector"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        signature = self.getPlanes().signature(col("_vector"))
        return (
            self._vectors(dataset)
            .withColumn(self.getOutputCol(), signature)
            .drop("_vector")
        )


class HyperplaneModel(_SimilaritySearchStage, Model):
    """Hashes and searches fixed-dimension vectors using stored hyperplanes."""

    normals = declare_param(
        "normals", "each plane's normal", TypeConverters.toListListFloat
    )
    bands = declare_param("bands", "each plane's band", TypeConverters.toListInt)
    offsets = declare_param(
        "offsets", "each stack of planes' offset, if any", TypeConverters.toListFloat
    )

    @classmethod
    def from_planes(cls, planes: Hyperplanes, **kwargs) -> HyperplaneModel:
        """Create a model from the given hyperplanes."""
        if planes.offsets is not None:
            kwargs["offsets"] = planes.offsets.tolist()
        return cls(
            normals=planes.normals.tolist(),
            bands=planes.bands.tolist(),
            numHashTables=planes.n_bands,
            bitsPerTable=max(map(len, planes.band_planes)),
            **kwargs,
        )

    def getPlanes(self) -> Hyperplanes:
        """Return the hyperplanes used for hashing."""
        offsets = self.getOrDefault(self.offsets) if self.isSet(self.offsets) else None
        return Hyperplanes(
            self.getOrDefault(self.normals), self.getOrDefault(self.bands), offsets
        )

    def _vectors(self, dataset: DataFrame) -> DataFrame:
        return self._with_vector(
            dataset, self.getInputCol(), self.getPlanes().dimension
        )

    def _measure(
        self, df: DataFrame, key: QueryVector, dist_col: str
    ) -> tuple[DataFrame, list[int]]:
        planes = self.getPlanes()
        key_array = (
            key.toArray()
            if isinstance(key, Vector)
            else np.array(key, dtype=np.float64)
        )
        if key_array.shape != (planes.dimension,) or not np.isfinite(key_array).all():
            raise ValueError(f"The key must hold {planes.dimension} finite numbers")
        df = df.withColumn("_key", vector_literal(key_array))
        df = df.withColumn(
            dist_col, distance("_vector", "_key", planes.dimension)
        ).drop("_key")
        return df, planes.bucket_matrix(key_array[np.newaxis])[0].tolist()

    def _join(
        self, left: DataFrame, right: DataFrame | None, threshold: float
    ) -> DataFrame:
        planes = self.getPlanes()
        columns = "id", "vector", planes.buckets_of(col("signature")).alias("buckets")
        join_inputs = [
            None if df is None else df.select(*columns) for df in (left, right)
        ]
        return similarity_join(*join_inputs, planes, threshold)


class SparseHyperplaneHasher(_SimilaritySearchStage):
    """Hashes and searches sparse vectors, such as ``HashingTF`` output, without densifying them.

    The hyperplanes are derived from the seed, so no fitting is needed and any dimension is
    supported at no extra cost.
    """

    def getPlanes(self) -> SparseHyperplanes:
        """Return the hyperplanes used for hashing."""
        if self.getBitsPerTable() > MAX_BAND_PLANES:
            raise ValueError(f"A band holds at most {MAX_BAND_PLANES} planes")
        return SparseHyperplanes(
            self.getNumHashTables(), self.getBitsPerTable(), self.getSeed()
        )

    def _vectors(self, dataset: DataFrame) -> DataFrame:
        df = dataset.withColumn(
            "_vector", sparse.as_sparse(dataset, self.getInputCol())
        )
        error_msg = (
            f"Column {self.getInputCol()} holds a vector that is null or not finite"
        )
        return self._checked(
            df, "_vector", sparse.is_valid_sparse_vector(col("_vector")), error_msg
        )

    def _measure(
        self, df: DataFrame, key: QueryVector, dist_col: str
    ) -> tuple[DataFrame, list[int]]:
        if not isinstance(key, SparseVector):
            key = SparseVector(len(key), range(len(key)), list(key))
        if not np.isfinite(key.values).all():
            raise ValueError("The key must hold finite numbers")
        planes = self.getPlanes()
        key_struct = {"indices": key.indices, "values": key.values}
        key_df = create_local_df(
            df.sparkSession, [(key_struct,)], f"key {sparse.SPARSE_VECTOR_SCHEMA}"
        )
        signature_df = key_df.select(planes.signature(col("key")).alias("signature"))
        key_buckets = signature_df.select(planes.buckets_of(col("signature"))).first()[
            0
        ]
        dist_expr = sparse.sparse_distance(col("_vector"), col("_key"))
        df = (
            df.withColumn("_key", key_df.scalar())
            .withColumn(dist_col, dist_expr)
            .drop("_key")
        )
        return df, key_buckets

    def _join(
        self, left: DataFrame, right: DataFrame | None, threshold: float
    ) -> DataFrame:
        pairs = sparse_similarity_join(left, right, self.getPlanes(), threshold)
        return symmetrize_pairs(pairs, left) if right is None else pairs
