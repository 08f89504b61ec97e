"""Tests for the hyperplane LSH pipeline stages: hashing, persistence and similarity search."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors

from tallyplane.functions.hyperplanes import Hyperplanes
from tallyplane.ml import HyperplaneHasher, HyperplaneModel
from tallyplane.operators.neighbors import (
    add_pair_agreements,
    add_pair_distances,
    select_valid_vectors,
)
from tallyplane.sources.outputs import write_result
from tallyplane.workspace import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan

# Four fixed hyperplanes, and test vectors paired with their hand-computed signatures.
PLANES = Hyperplanes([[1, 1, -1, -1], [-1, 1, -1, 1], [1, -1, 1, -1], [-1, -1, 1, -1]])
SIGNATURE_CASES = [
    ([2, 1, 4, -3], [1, -1, 1, 1]),
    ([-1, -2, 3, 4], [-1, -1, -1, 1]),
    ([-3, 1, 1, 2], [-1, 1, -1, 1]),
    ([1, 2, 3, 4], [-1, 1, -1, -1]),
    ([0, 0, 0, 0], [-1, -1, -1, -1]),
]


@pytest.fixture(scope="module")
def rows(spark):
    vectors = [
        (index, Vectors.dense(vector))
        for index, (vector, _) in enumerate(SIGNATURE_CASES)
    ]
    return spark.createDataFrame(vectors, ["id", "features"])


def test_signatures_treat_zero_dot_product_as_negative(rows):
    hashed_df = HyperplaneModel.from_planes(PLANES).transform(rows)
    assert hashed_df.columns == ["id", "features", "signature"]
    expected = [
        (index, signature) for index, (_, signature) in enumerate(SIGNATURE_CASES)
    ]
    assert_same_rows(hashed_df.drop("features"), expected)


def test_near_zero_dot_products_use_sequential_summation():
    vectors = np.random.RandomState(0).choice([0.1, 0.2, 0.3, -0.1], (3000, 12))
    planes = Hyperplanes.draw(12, 20, 1, seed=0)
    sequential_sums = np.cumsum(vectors[:, np.newaxis] * planes.normals, axis=2)[
        :, :, -1
    ]
    assert np.array_equal(planes.sides(vectors), sequential_sums > 0)


def test_pair_agreements_and_distances(spark, rows):
    pairs_df = create_local_df(
        spark, [(1, 2), (4, 4), (0, 3), (0, 9)], "left_id bigint, right_id bigint"
    )
    vectors_df = select_valid_vectors(rows, "id", "features", 4)
    expected_agreements = [(1, 2, 0.75), (4, 4, 1), (0, 3, 0), (0, 9, None)]
    assert_same_rows(
        add_pair_agreements(pairs_df, vectors_df, PLANES), expected_agreements
    )
    expected_distances = [(1, 2, 21**0.5), (4, 4, 0), (0, 3, 52**0.5), (0, 9, None)]
    assert_same_rows(add_pair_distances(pairs_df, vectors_df, 4), expected_distances)


def test_distance_between_high_dimensional_vectors(spark):
    rows = [(1, [1] * 400), (2, [3] * 400)]
    vectors_df = create_local_df(spark, rows, "id bigint, vector array<double>")
    pairs_df = create_local_df(
        spark, [(1, 2), (1, 3)], "left_id bigint, right_id bigint"
    )
    assert_same_rows(
        add_pair_distances(pairs_df, vectors_df, 400), [(1, 2, 40), (1, 3, None)]
    )


def test_planes_depend_only_on_seed_and_dimension(rows):
    def fit_normals(seed, df):
        hasher = HyperplaneHasher().setNumHashTables(5).setBitsPerTable(3).setSeed(seed)
        return hasher.fit(df).getPlanes().normals

    assert np.array_equal(fit_normals(19, rows), fit_normals(19, rows.limit(1)))
    assert not np.array_equal(fit_normals(19, rows), fit_normals(20, rows))
    assert np.unique(fit_normals(19, rows), axis=0).shape == (15, 4)
    assert set(fit_normals(19, rows).ravel()) == {-1, 1}


def test_draw_supports_more_planes_than_sign_patterns():
    assert Hyperplanes.draw(2, 10, 1, seed=0).normals.shape == (10, 2)


def test_pipeline_save_load_round_trip_is_exact(rows, tmp_path):
    hasher = HyperplaneHasher(numHashTables=3, bitsPerTable=2, seed=19)
    hasher.setInputCol("features").setOutputCol("hashes")
    Pipeline(stages=[hasher]).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(rows).save(f"{tmp_path}/fitted")
    loaded_model = PipelineModel.load(f"{tmp_path}/fitted")
    expected_model = hasher.fit(rows)
    assert np.array_equal(
        loaded_model.stages[0].getPlanes().normals, expected_model.getPlanes().normals
    )
    assert loaded_model.stages[0].getPlanes().bands.tolist() == [0, 0, 1, 1, 2, 2]
    assert (
        loaded_model.transform(rows).collect()
        == expected_model.transform(rows).collect()
    )


def test_invalid_input_raises_descriptive_error(spark, rows):
    with pytest.raises(TypeError, match="must hold vectors"):
        HyperplaneHasher(inputCol="id").fit(rows)
    wrong_dimension_df = create_local_df(
        spark, [([1.0, 2.0],)], "features array<double>"
    )
    with pytest.raises(PySparkException, match="not 4 finite numbers"):
        HyperplaneModel.from_planes(PLANES).transform(wrong_dimension_df).collect()
    with pytest.raises(ValueError, match="key must hold 4"):
        HyperplaneModel.from_planes(PLANES).approxNearestNeighbors(rows, [1, 2], 1)


def test_nearest_neighbors_returns_only_lsh_candidates(rows):
    model = HyperplaneModel.from_planes(PLANES)
    neighbors = model.approxNearestNeighbors(
        rows, Vectors.dense(1, 2, 3, 4), 10
    ).collect()
    assert [row.id for row in neighbors] == [3, 1, 2, 4]
    assert [row.distCol**2 for row in neighbors] == pytest.approx([0, 20, 25, 30])


def test_similarity_join_uses_exclusive_threshold_and_returns_all_columns(rows):
    model = HyperplaneModel.from_planes(PLANES)
    joined_df = model.approxSimilarityJoin(rows, rows, 5)
    assert joined_df.columns == ["datasetA", "datasetB", "distCol"]
    assert joined_df.select("datasetA.*").columns == rows.columns
    expected_pairs = [
        (1, 2),
        (2, 1),
        (1, 3),
        (3, 1),
        (2, 4),
        (4, 2),
        *[(i, i) for i in range(5)],
    ]
    assert_same_rows(joined_df.select("datasetA.id", "datasetB.id"), expected_pairs)
    single_row_join_df = model.approxSimilarityJoin(rows.filter("id = 3"), rows, 5.01)
    assert_same_rows(single_row_join_df.select("datasetB.id"), [(1,), (2,), (3,)])


def test_searches_reuse_precomputed_hashes(rows, tmp_path, monkeypatch):
    model = HyperplaneModel.from_planes(PLANES)
    baseline_df = model.approxSimilarityJoin(rows, rows, 5)
    expected = baseline_df.select("datasetA.id", "datasetB.id").collect()
    hashed_df = write_result(model.transform(rows), f"{tmp_path}/hashed")
    neighbors_df = model.approxNearestNeighbors(hashed_df, [1, 2, 3, 4], 10)
    assert [row.id for row in neighbors_df.collect()] == [
        3,
        1,
        2,
        4,
    ] and "Python" not in get_physical_plan(neighbors_df)
    monkeypatch.setattr(Hyperplanes, "sides", None)
    for right_df in (hashed_df, hashed_df.select("*")):
        joined_df = model.approxSimilarityJoin(hashed_df, right_df, 5)
        assert_same_rows(joined_df.select("datasetA.id", "datasetB.id"), expected)


def test_saved_model_preserves_all_hyperplane_parameters(rows, tmp_path):
    offset_planes = Hyperplanes(
        [[1, 0, 0, 0], [0, 0.5, 0, 0]], [0, 0], offsets=[0.25, 1.75]
    )
    assert offset_planes.sides(
        np.outer([-0.5, 0, 0.7, 0.8, 2, 3], [1, 1, 0, 0])
    ).T.tolist() == [
        [False, True, True, False, True, False],
        [False, False, True, True, True, False],
    ]
    HyperplaneModel.from_planes(offset_planes).save(f"{tmp_path}/model")
    loaded_model = HyperplaneModel.load(f"{tmp_path}/model")
    assert (loaded_model.getNumHashTables(), loaded_model.getBitsPerTable()) == (1, 2)
    assert loaded_model.getPlanes().offsets.tolist() == [0.25, 1.75]
