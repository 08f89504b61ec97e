"""Tests that compare vector search with brute-force results on every execution path."""

import shutil
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyplane.functions.hyperplanes import Hyperplanes
from tallyplane.functions.matrices import to_list_array
from tallyplane.jobs.vectors import load_index, load_model, store_index
from tallyplane.ml import HyperplaneModel
from tallyplane.operators import (
    blocks,
    close_pairs,
    hash_tuning,
    joins,
    neighbors,
    vector_index,
)
from tallyplane.operators.close_pairs import NeighborSearch
from tallyplane.operators.vector_index import VectorIndex
from tallyplane.plans import vectors as plans
from tallyplane.plans import vectors_sql
from tallyplane.workspace import ScratchSpace, materialize, create_local_df
from tests.helpers import (
    all_finite,
    assert_matches_sql,
    assert_same_rows,
    distance_matrix,
    get_physical_plan,
    read_rows,
)

PLANES = Hyperplanes.draw(dimension=6, n_bands=3, band_size=3, seed=5)


def make_vector_df(spark, matrix):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "vector": to_list_array(matrix)})
    )


def generate_unit_vectors(rng, count, dimension):
    matrix = rng.randn(count, dimension)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_skewed_vectors(seed, count):
    """Generate small-integer vectors with many ties and zero dot products; a third are equal."""
    matrix = np.random.RandomState(seed).randint(-2, 3, (count, 6)).astype(float)
    matrix[::3] = [1, 0, 1, 2, 0, -1]
    matrix[1] = 0
    matrix[2] = matrix[4] = [2.0**80, 0, 0, 0, 0, 0]
    return matrix


def candidate_pairs(left, right, radius):
    left_bits, right_bits = (
        (m @ PLANES.normals.T > 0).reshape(-1, 3, 3) for m in (left, right)
    )
    collisions = (left_bits[:, np.newaxis] == right_bits).all(axis=3).any(axis=2)
    distances = distance_matrix(left, right)
    return [
        (i, j, distances[i, j])
        for i, j in zip(*np.nonzero(collisions & (distances < radius)))
    ]


def select_k_nearest(pairs, k):
    candidates_by_left = defaultdict(list)
    for left, right, distance in pairs:
        candidates_by_left[left].append((distance, right))
    return [
        (left, right, distance, rank)
        for left, candidates in candidates_by_left.items()
        for rank, (distance, right) in enumerate(sorted(candidates)[:k], 1)
    ]


@pytest.fixture(params=["broadcast", "cells", "tiles"])
def layout(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(blocks, "BROADCAST_ROWS", 5)
        monkeypatch.setattr(blocks, "CELL_ROWS", 100)
    if request.param == "tiles":
        monkeypatch.setattr(blocks, "BLOCK_ROWS", 40)
        monkeypatch.setattr(close_pairs, "_LARGE_PART_PAIRS", 10)
        monkeypatch.setattr(close_pairs, "SHORTLIST_PARTNERS", 2)


@pytest.mark.usefixtures("layout")
class TestEveryLayout:
    @pytest.mark.parametrize("sizes", [(150, 400), (400, 150)])
    def test_two_tables(self, spark, sizes):
        left = generate_skewed_vectors(1, sizes[0])
        right = generate_skewed_vectors(2, sizes[1])
        dfs = make_vector_df(spark, left), make_vector_df(spark, right)
        expected = candidate_pairs(left, right, 3)
        assert_same_rows(neighbors.similarity_join(*dfs, PLANES, 3), expected)
        expected = select_k_nearest(candidate_pairs(left, right, np.inf), 4)
        assert_same_rows(neighbors.find_nearest_neighbors(*dfs, PLANES, 4), expected)

    def test_one_table(self, spark):
        matrix = generate_skewed_vectors(3, 400)
        df = make_vector_df(spark, matrix)
        pairs = candidate_pairs(matrix, matrix, 3)
        assert_same_rows(neighbors.similarity_join(df, None, PLANES, 3), pairs)
        non_self_pairs = [pair for pair in pairs if pair[0] != pair[1]]
        assert_same_rows(
            neighbors.neighbor_graph(df, PLANES, 3, 3),
            select_k_nearest(non_self_pairs, 3),
        )

    def test_recall_report(self, spark, odd_dir):
        assert_matches_sql(
            plans.recall_report(spark, odd_dir), odd_dir, vectors_sql.RECALL_REPORT
        )


def compute_block_sizes(df, planes, radius):
    """Return both block sizes and the number of same-bucket pairs for each self-join cell."""

    def measure_cell(left, right, _cell):
        bucket_keys = left.buckets[:, blocks.OWN], right.buckets[:, blocks.OWN]
        n_pairs = np.count_nonzero(np.equal.outer(*bucket_keys))
        yield pa.record_batch(
            {"left": [len(left)], "right": [len(right)], "pairs": [n_pairs]}
        )

    with ScratchSpace() as scratch:
        entries = blocks.assign_cells(
            VectorIndex.build(df, planes).distinct(), None, radius, scratch
        )
        assert not {"vector", "buckets"} & set(entries.columns)
        sizes = blocks.compare_cells(
            entries, measure_cell, "left bigint, right bigint, pairs bigint"
        )
        return np.array(sizes.collect())


def test_collinear_vectors_are_partitioned_by_norm_without_losing_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "CELL_ROWS", 20)
    matrix = np.outer(np.arange(600) / 4, [0, 0, 3, 0, 4, 0])
    df = make_vector_df(spark, matrix)
    expected = candidate_pairs(matrix, matrix, 2.51)
    assert_same_rows(neighbors.similarity_join(df, None, PLANES, 2.51), expected)
    assert compute_block_sizes(df, PLANES, 2.51)[:, :2].max() < 150


def test_hot_bucket_is_split_into_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    near_duplicates_df = make_vector_df(
        spark, 1 + np.random.RandomState(0).rand(1000, 2) / 1000
    )
    sizes = compute_block_sizes(near_duplicates_df, Hyperplanes([[1, 1]]), np.inf)
    assert sizes[:, :2].max() < 150
    assert sizes[:, 2].sum() == 1000 * 1000


def test_cluster_below_sketch_resolution_yields_few_candidate_pairs(spark):
    matrix = 1 + np.random.RandomState(1).rand(1500, 6) / 1000
    index = VectorIndex.build(make_vector_df(spark, matrix), PLANES)
    candidates_df = vector_index.find_candidate_pairs(
        index.distinct(), None, NeighborSearch(1, 3)
    )
    assert candidates_df.count() < 10 * len(matrix)
    non_self_pairs = [
        pair for pair in candidate_pairs(matrix, matrix, 6e-4) if pair[0] != pair[1]
    ]
    assert_same_rows(index.neighbor_graph(2, 6e-4), select_k_nearest(non_self_pairs, 2))


def test_stored_index_is_searched_without_rehashing(spark, tmp_path, monkeypatch):
    queries = generate_skewed_vectors(5, 20)
    stored = generate_skewed_vectors(6, 3000)
    store_index(
        make_vector_df(spark, stored),
        HyperplaneModel.from_planes(PLANES),
        str(tmp_path),
    )
    query_index = VectorIndex.build(make_vector_df(spark, queries), PLANES)
    monkeypatch.setattr(Hyperplanes, "sides", None)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert load_model(str(tmp_path)).getNumHashTables() == 3
    actual = query_index.nearest_in(load_index(spark, str(tmp_path)), 5)
    assert_same_rows(
        actual, select_k_nearest(candidate_pairs(queries, stored, np.inf), 5)
    )


def test_assign_cells_does_not_scan_stored_index(spark, tmp_path):
    df = make_vector_df(
        spark,
        generate_unit_vectors(np.random.RandomState(2), blocks.BLOCK_ROWS + 1, 16),
    )
    store_index(
        df, HyperplaneModel.from_planes(Hyperplanes.draw(16, 2, 12, 0)), str(tmp_path)
    )
    index = load_index(spark, str(tmp_path))
    fail_on_scan_df = index.distinct().filter("assert_true(id < 0) IS NULL")
    with ScratchSpace() as scratch:
        blocks.assign_cells(fail_on_scan_df, None, 1, scratch, index.census)
    bucket_counts = (
        index.distinct().selectExpr("posexplode(buckets)").groupBy("pos", "col").count()
    )
    assert index.census.n_rows == blocks.BLOCK_ROWS + 1
    assert index.census.bucket_bound >= bucket_counts.agg({"count": "max"}).first()[0]


def test_search_passes_precomputed_size_to_broadcast_check(spark, monkeypatch):
    query_index, index = (
        VectorIndex.build(
            make_vector_df(spark, generate_skewed_vectors(seed, 10 * seed)), PLANES
        )
        for seed in (2, 9)
    )

    def fake_fits_broadcast(table, table_bytes=None):
        assert table_bytes == joins._measure_memory_bytes(table)
        return True

    monkeypatch.setattr(joins, "fits_broadcast", fake_fits_broadcast)
    for include_self_join in (False, True):
        query_index.search(index, NeighborSearch(3, 1), include_self_join)


def test_load_index_computes_missing_statistics(spark, tmp_path):
    index = VectorIndex.build(
        make_vector_df(spark, generate_skewed_vectors(5, 50)), PLANES
    )
    index.rows.write.parquet(f"{tmp_path}/vectors")
    HyperplaneModel.from_planes(PLANES).save(f"{tmp_path}/model")
    assert load_index(spark, str(tmp_path)).census.n_rows == index.distinct().count()


def test_dense_cluster_is_searched_within_and_across_indexes(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 400)
    matrix = 1 + np.random.RandomState(3).rand(700, 6) / 1000
    df = make_vector_df(spark, matrix)
    old_index, new_index = (
        VectorIndex.build(df.filter(f"id {op} 200"), PLANES) for op in ("<", ">=")
    )
    actual = new_index.search(
        old_index, NeighborSearch(1, 1, earlier_only=True), also_here=True
    ).collect()
    expected = [
        (i, j, d) for i, j, d in candidate_pairs(matrix, matrix, 1) if j < i >= 200
    ]
    assert sorted(select_k_nearest(actual, 1)) == select_k_nearest(expected, 1)


@pytest.fixture
def sketches_sent(monkeypatch):
    """Record the number of entries shuffled by each sketch-based ``compare_cells`` call."""
    counts = []

    def compare_cells_spy(entries, *args):
        if "sketch" in entries.columns:
            counts.append(entries.count())
        return blocks.compare_cells(entries, *args)

    monkeypatch.setattr(vector_index, "compare_cells", compare_cells_spy)
    return counts


def test_only_buckets_with_more_than_k_candidates_shuffle_sketches(
    spark, sketches_sent
):
    quadrant_planes = Hyperplanes([[1, 0], [0, 1]], [0, 0])
    queries = [[1, 1], [-1, 1], *([-n, -1] for n in range(1, 30))]
    stored = [[1, 2], [1, 3], [1, 9], [-1, 4], [-1, 6], [1, -1], [2, -1], [3, -1]]
    queries, index = (
        VectorIndex.build(make_vector_df(spark, np.array(m, float)), quadrant_planes)
        for m in (queries, stored)
    )
    expected = [(0, 0, 1, 1), (0, 1, 2, 2), (1, 3, 3, 1), (1, 4, 5, 2)]
    assert_same_rows(queries.nearest_in(index, 2), expected)
    assert sketches_sent == [1 + 3]


@pytest.mark.parametrize(
    "block_rows", [blocks.BLOCK_ROWS, 12], ids=["cells", "some tiles"]
)
def test_id_only_first_pass_yields_same_pairs_with_null_and_duplicate_ids(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(blocks, "CELL_ROWS", 8)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", block_rows)

    def build_edge_case_index(seed):
        df = make_vector_df(spark, generate_skewed_vectors(seed, 70))
        df = df.union(df.filter("id < 6")).selectExpr(
            "nullif(id % 50, 7) AS id", "vector"
        )
        return VectorIndex.build(df, PLANES).distinct()

    def collect_candidates(left, right, share):
        monkeypatch.setattr(vector_index, "MAX_CONTESTED_SHARE", share)
        return sorted(
            vector_index.find_candidate_pairs(
                left, right, NeighborSearch(k=4)
            ).collect()
        )

    left = build_edge_case_index(1)
    right = build_edge_case_index(2)
    assert (
        collect_candidates(left, right, share=1)
        == collect_candidates(left, right, share=-1)
        != []
    )
    assert collect_candidates(left, right.limit(0), share=1) == []


def test_highly_compressed_duplicate_vectors_are_not_broadcast(spark):
    vectors = materialize(
        spark.range(1_500_000).selectExpr("id", "array_repeat(0.5D, 32) AS vector")
    )
    assert joins.estimate_size_bytes(vectors) < joins.BROADCAST_BYTES
    pairs = create_local_df(
        spark, [(1, 1_499_999), (1, -1)], "left_id bigint, right_id bigint"
    )
    scored_df = neighbors.add_pair_distances(pairs, vectors, 32)
    assert_same_rows(scored_df, [(1, 1_499_999, 0), (1, -1, None)])
    assert "Broadcast" not in get_physical_plan(scored_df)


@pytest.mark.parametrize(
    "hot_pair", ["id % 2, id", "id, id % 2"], ids=["left", "right"]
)
def test_left_and_right_joins_reuse_one_vector_shuffle(spark, monkeypatch, hot_pair):
    vectors = materialize(
        spark.range(500).selectExpr("id", "array(double(id)) AS vector")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", joins.estimate_size_bytes(vectors))
    pairs = spark.sql(f"SELECT {hot_pair} FROM range(500)").toDF("left_id", "right_id")
    scored_df = neighbors.add_pair_distances(pairs, vectors, 1)
    assert_same_rows(
        scored_df, [(left, right, abs(left - right)) for left, right in pairs.collect()]
    )
    final_plan = get_physical_plan(scored_df).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == final_plan.count("ReusedExchange") == 1
    assert "_salt" in final_plan and "Broadcast" not in final_plan


def test_shuffle_join_preserves_null_unmatched_and_duplicate_ids(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(1, [0]), (2, [3]), (2, [4]), (None, [9])]
    vectors = materialize(
        create_local_df(spark, rows, "id bigint, vector array<double>")
    )
    id_pairs = [(1, 2), (1, 2), (1, 1), (1, 7), (7, 1), (None, 1), (None, None)]
    pairs = create_local_df(spark, id_pairs, "left_id bigint, right_id bigint")
    expected = [
        *[(1, 2, 3), (1, 2, 4)] * 2,
        *[(1, 1, 0), (1, 7, None), (7, 1, None), (None, 1, 9), (None, None, 0)],
    ]
    assert_same_rows(neighbors.add_pair_distances(pairs, vectors, 1), expected)
    assert neighbors.add_pair_distances(pairs.limit(0), vectors, 1).isEmpty()


def test_prefilter_keeps_all_pairs_far_from_origin(spark):
    matrix = 1e7 + np.random.RandomState(4).rand(200, 6)
    df = make_vector_df(spark, matrix)
    assert_same_rows(
        neighbors.similarity_join(df, df, PLANES, 0.5),
        candidate_pairs(matrix, matrix, 0.5),
    )


@pytest.mark.parametrize("dimension", [1, 6, 50])
def test_duplicate_vectors_with_extreme_values_are_neighbors(spark, dimension):
    matrix = np.outer([1e308, 1e308, -1e200, -1e200, 1e-300, 0, 5], np.ones(dimension))
    df = make_vector_df(spark, matrix)
    planes = hash_tuning.choose_planes(df, dimension, 0.25)
    expected = [(left, left ^ 1, 0, 1) for left in range(6)]
    assert_same_rows(neighbors.neighbor_graph(df, planes, 3, 0.25), expected)


@pytest.mark.parametrize("length", [0.05, 0.3, 0.6, 1, 20])
def test_tuned_planes_find_pairs_at_radius_for_any_norm(spark, length):
    rng = np.random.RandomState(6)
    anchors, directions = (
        m / np.linalg.norm(m, axis=1, keepdims=True) for m in rng.randn(2, 500, 16)
    )
    anchors, perturbed = anchors * length, anchors * length + directions * 0.249
    distractors = rng.randn(4000, 16) * 1000
    df = make_vector_df(spark, np.vstack([anchors, perturbed, distractors]))
    pairs = neighbors.similarity_join(
        df, None, hash_tuning.choose_planes(df, 16, 0.25), 0.25
    )
    assert pairs.filter("right_id = left_id + 500").count() >= 0.95 * 500


@pytest.mark.parametrize(("n_others", "length"), [(19_500, 10), (110_000, 3)])
def test_finds_rare_low_norm_pairs_among_high_norm_vectors(spark, n_others, length):
    rng = np.random.RandomState(7)
    anchors = generate_unit_vectors(rng, 250, 32)
    perturbed = anchors + 0.22 * generate_unit_vectors(rng, 250, 32)
    df = materialize(
        make_vector_df(
            spark,
            np.vstack(
                [anchors, perturbed, length * generate_unit_vectors(rng, n_others, 32)]
            ),
        )
    )
    pairs = neighbors.near_pairs(df, hash_tuning.choose_planes(df, 32, 0.25), 0.25)
    assert pairs.count() >= 0.97 * 250
    graph = neighbors.neighbor_graph(
        df, hash_tuning.choose_planes(df, 32, 0.35), 3, 0.35
    )
    assert graph.count() >= 0.97 * 500


def test_low_norm_vectors_do_not_all_hash_to_one_bucket(spark):
    df = materialize(
        make_vector_df(
            spark, 0.65 * generate_unit_vectors(np.random.RandomState(8), 40_000, 32)
        )
    )
    sizes = compute_block_sizes(df, hash_tuning.choose_planes(df, 32, 0.35), 0.35)
    assert sizes[:, 2].sum() < 0.35 * 40_000**2


def load_vectors(data_dir):
    rows = read_rows(data_dir, "feature_vectors")
    rows = [row for row in rows if all_finite(row["features"], 32)]
    return [row["vec_id"] for row in rows], np.array([row["features"] for row in rows])


def find_exact_pairs(data_dir, radius):
    ids, matrix = load_vectors(data_dir)
    distances = distance_matrix(matrix, matrix)
    return {
        (ids[i], ids[j]): distances[i, j]
        for i, j in zip(*np.nonzero(distances < radius))
    }


def test_near_duplicate_vectors(spark, filled_dir):
    expected = find_exact_pairs(filled_dir, 0.25)
    rows = plans.near_duplicate_vectors(spark, filled_dir).collect()
    actual = {(left, right): distance for left, right, distance in rows}
    assert len(actual) == len(rows)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert all((right, left) in actual for left, right in actual)
    missed_distances = [
        distance for pair, distance in expected.items() if pair not in actual
    ]
    assert 0 not in missed_distances
    assert len(missed_distances) <= 0.03 * sum(
        distance > 0 for distance in expected.values()
    )


def test_neighbor_graph(spark, filled_dir):
    pairs = [
        (*pair, distance)
        for pair, distance in find_exact_pairs(filled_dir, 0.35).items()
    ]
    expected = select_k_nearest([pair for pair in pairs if pair[0] != pair[1]], 3)
    graph = plans.neighbor_graph(spark, filled_dir)
    actual = [tuple(row)[:3] for row in graph.collect()]
    assert set(actual) <= set(pairs)
    assert len(set(actual) & {row[:3] for row in expected}) >= 0.97 * len(expected)
    assert_same_rows(
        plans.neighbor_graph(spark, filled_dir), select_k_nearest(actual, 3)
    )


def test_fitted_plane_balance(spark, filled_dir):
    _, matrix = load_vectors(filled_dir)
    rows = sorted(plans.fitted_plane_balance(spark, filled_dir).collect())
    assert [row.plane_no for row in rows] == [0, 1, 2, 3]
    for row in rows:
        n_positive = np.count_nonzero(matrix @ row.normal > 0)
        assert row[2:] == (len(matrix), n_positive, len(matrix) - n_positive)


def test_empty_tables(spark, empty_dir):
    assert plans.near_duplicate_vectors(spark, empty_dir).isEmpty()
    assert plans.neighbor_graph(spark, empty_dir).isEmpty()
    balance = plans.fitted_plane_balance(spark, empty_dir).drop("normal")
    assert_same_rows(balance, [(plane_no, 0, 0, 0) for plane_no in range(4)])


def test_invalid_probes_return_no_matches(spark, odd_dir, tmp_path):
    for name in ("feature_vectors", "hyperplanes"):
        shutil.copy(f"{odd_dir}/{name}.parquet", tmp_path)
    probes = create_local_df(
        spark, [(1, None), (2, [1.0])], "probe_id bigint, features array<double>"
    )
    probes.write.parquet(f"{tmp_path}/probe_vectors.parquet")
    for query in (
        plans.first_probe_neighbors,
        plans.probe_neighbors,
        plans.probe_matches,
    ):
        assert query(spark, str(tmp_path)).isEmpty()
    report = plans.recall_report(spark, str(tmp_path)).drop("n_bands", "n_bits")
    assert_same_rows(report, [(0, 0, 0, None)] * 20)
