"""Tests for the streaming jobs: multiple micro-batches, late and invalid rows, restarts and replays."""

from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tallyplane import files
from tallyplane.functions.hyperplanes import Hyperplanes
from tallyplane.jobs.vectors import store_index
from tallyplane.ml import HyperplaneModel, LinearModel
from tallyplane.operators import blocks, vector_index
from tallyplane.operators.least_squares import LabeledPoints
from tallyplane.sources.versioned import VersionedTable
from tallyplane.streaming import linking, running, scoring
from tallyplane.workspace import create_local_df
from tests.helpers import assert_same_rows
from tests.odd_tables import listing

JANUARY_TIMESTAMP = datetime(2024, 1, 31, 23, 59, tzinfo=timezone.utc)
MARCH_TIMESTAMP = datetime(2024, 3, 1, tzinfo=timezone.utc)


class FileStreamHarness:
    """Write input files for a streaming job and restart the job for each file."""

    def __init__(self, spark, base_dir, schema, job):
        self.spark = spark
        self.folder = base_dir
        self.schema = schema
        self.job = job
        self.table_path = f"{base_dir}/table"

    def deliver(self, *rows):
        batch_df = create_local_df(self.spark, rows, self.schema)
        batch_df.coalesce(1).write.parquet(f"{self.folder}/inbox", mode="append")
        self.run()

    def run(self):
        stream_df = self.spark.readStream.schema(self.schema).parquet(
            f"{self.folder}/inbox"
        )
        self.job(stream_df, self.table_path).trigger(
            availableNow=True
        ).start().awaitTermination()

    def replay_last_batch(self):
        """Simulate a crash between the sink write and Spark's checkpoint commit, then restart."""
        commit_file = max(self.folder.glob("table/*/commits/[0-9]*"))
        for path in commit_file.parent.glob(f"*{commit_file.name}*"):
            path.unlink()
        self.run()
        assert commit_file.exists()

    def table(self):
        return VersionedTable(self.spark, self.table_path).read()


def test_price_moments_recover_from_crash_before_or_after_commit(
    spark, tmp_path, monkeypatch
):
    harness = FileStreamHarness(spark, tmp_path, "line string", running.price_moments)
    harness.deliver((listing(100),), (listing(200),), (listing("price"),))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "publish_text", lambda *_: 1 / 0)
        harness.deliver((listing(0),), (listing(60),), ("7,1,2,3,4,5,6",))
    assert_same_rows(harness.table(), [("Northgate", 2, 150, 2500)])
    harness.run()
    harness.replay_last_batch()
    assert_same_rows(harness.table(), [("Northgate", 4, 90, 5300), (None, 1, 7, 0)])


def test_tag_counts(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, "tags_lastfm string, scrobbles_lastfm int", running.tag_counts
    )
    harness.deliver((None, 1))
    harness.deliver(("rock; rock;pop", 9), ("jazz", None))
    harness.deliver(("rock", 4), (" pop; ", 12))
    harness.replay_last_batch()
    assert_same_rows(
        harness.table(), [("rock", 3, 9), ("pop", 2, 12), ("jazz", 1, None)]
    )


def test_late_review_rewrites_only_its_month_partition(spark, tmp_path):
    schema = "review string, posted_at timestamp"
    harness = FileStreamHarness(
        spark, tmp_path, schema, running.monthly_document_frequency
    )
    harness.deliver(
        ("Room room", JANUARY_TIMESTAMP),
        ("room", MARCH_TIMESTAMP),
        ("room", None),
        (None, MARCH_TIMESTAMP),
    )
    march_files = {path for path in harness.table().inputFiles() if "2024-03" in path}
    harness.deliver(("room view", JANUARY_TIMESTAMP))
    harness.replay_last_batch()
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    assert_same_rows(
        harness.table(),
        [(january, "room", 2), (january, "view", 1), (march, "room", 1)],
    )
    assert march_files and march_files <= set(harness.table().inputFiles())


def test_streaming_least_squares_accumulates_across_batches(spark, tmp_path):
    def job(stream_df, table_path):
        points = LabeledPoints.from_vectors(stream_df, "x", "y", 2)
        return running.fit_streaming_least_squares(points, table_path)

    values = np.random.RandomState(0).rand(40, 3)
    points = [(row[:2], row[2]) for row in values.tolist()]
    harness = FileStreamHarness(spark, tmp_path, "x array<double>, y double", job)
    harness.deliver(([1.0], 1.0), ([1.0, 2.0], None))
    harness.deliver(*points[:2])
    assert harness.table().first()[:3] == (2, None, None)
    harness.deliver(*points[2:])
    harness.replay_last_batch()
    design = np.column_stack([values[:, :2], np.ones(40)])
    weights, (squared_error,), *_ = np.linalg.lstsq(design, values[:, 2])
    assert_same_rows(
        harness.table().drop("factors"), [(40, weights.tolist(), squared_error / 40)]
    )


def test_points_are_scored_exactly_once_and_evaluated_by_event_date(spark, tmp_path):
    LinearModel(weights=[2, 1], featuresCol="x").save(f"{tmp_path}/model")

    def job(stream_df, table_path):
        return scoring.score_points(stream_df, f"{tmp_path}/model", table_path)

    harness = FileStreamHarness(
        spark, tmp_path, "x array<double>, y double, at timestamp", job
    )
    harness.deliver(
        ([1.0], 4.0, JANUARY_TIMESTAMP),
        ([1.0], float("nan"), MARCH_TIMESTAMP),
        (None, 1.0, MARCH_TIMESTAMP),
    )
    harness.deliver(([2.0], 8.0, JANUARY_TIMESTAMP), ([0.0], 1.0, None))
    harness.replay_last_batch()
    daily_error_df = scoring.compute_daily_error(
        spark.read.parquet(harness.table_path), "at", "y"
    )
    expected = [
        (JANUARY_TIMESTAMP.date(), 2, 2, 5),
        (MARCH_TIMESTAMP.date(), 1, 0, None),
        (None, 1, 1, 0),
    ]
    assert_same_rows(daily_error_df, expected)


@pytest.mark.parametrize(
    "max_rows", [blocks.BROADCAST_ROWS, 2], ids=["few probes", "many probes"]
)
def test_vectors_are_matched_exactly_once_to_nearest_candidate(
    spark, tmp_path, monkeypatch, max_rows
):
    monkeypatch.setattr(blocks, "BROADCAST_ROWS", max_rows)
    schema = "id bigint, vector array<double>"
    probes_df = create_local_df(
        spark, [(8, [1, 0]), (7, [1, 0]), (9, [-1.5, 0])], schema
    )

    def job(stream_df, table_path):
        return scoring.match_vectors(
            stream_df, probes_df, Hyperplanes([[1, 1]]), 2, table_path
        )

    harness = FileStreamHarness(spark, tmp_path, schema, job)
    harness.deliver((1, [1, 1]), (2, [3, 0]))
    harness.deliver((3, [0, 0]))
    harness.replay_last_batch()
    assert_same_rows(
        scoring.read_matches(spark, harness.table_path), [(1, 7, 1), (3, 9, 1.5)]
    )


def test_incoming_vectors_are_linked_to_nearest_earlier_vector_and_indexed(
    spark, tmp_path
):
    schema = "id bigint, vector array<double>"
    index_path = f"{tmp_path}/index"
    model = HyperplaneModel.from_planes(Hyperplanes([[1, 0]]))
    store_index(
        create_local_df(spark, [(90, [1, 0]), (80, [1, 0])], schema), model, index_path
    )

    def job(stream_df, table_path):
        return linking.link_incoming_vectors(stream_df, index_path, 3, table_path)

    harness = FileStreamHarness(spark, tmp_path, schema, job)
    harness.deliver((1, [5, 0]), (2, [5, 0]), (3, [5, 1]), (4, [1, 0]))
    index_files_before = set(tmp_path.glob("index/**/*.parquet"))
    harness.deliver((5, [3, 0]), (6, [5, 1.5]), (7, [-1, 0]), (8, [5, 0]))
    harness.replay_last_batch()
    expected = [
        *[
            (1, None, None, None),
            (2, "arrived", 1, 0),
            (3, "arrived", 1, 1),
            (4, "stored", 80, 0),
        ],
        *[(5, "stored", 80, 2), (6, "arrived", 3, 0.5), (7, None, None, None)],
        (8, "arrived", 1, 0),
    ]
    assert_same_rows(linking.read_links(spark, harness.table_path), expected)
    assert index_files_before < set(tmp_path.glob("index/**/*.parquet"))


def make_linking_harness(spark, base_dir, index_rows):
    schema = "id bigint, vector array<double>"
    index_path = f"{base_dir}/index"
    model = HyperplaneModel.from_planes(Hyperplanes([[1, 0]]))
    store_index(create_local_df(spark, index_rows, schema), model, index_path)
    return FileStreamHarness(
        spark,
        base_dir,
        schema,
        lambda df, path: linking.link_incoming_vectors(df, index_path, 3, path),
    )


def test_incoming_vectors_are_processed_once_per_search(spark, tmp_path, monkeypatch):
    entry_counts = []

    def compare_cells_spy(entries_df, *args):
        entry_counts.append(entries_df.count())
        return blocks.compare_cells(entries_df, *args)

    monkeypatch.setattr(vector_index, "compare_cells", compare_cells_spy)
    make_linking_harness(spark, tmp_path, [(1, [1, 0])]).deliver(
        (1, [5, 0]), (2, [5, 1]), (3, [5, 2])
    )
    assert entry_counts == [3, 3 + 1]


def test_linking_handles_empty_batches_and_null_or_duplicate_ids(spark, tmp_path):
    harness = make_linking_harness(
        spark, tmp_path, [(2, [1, 0]), (2, [1, 0]), (None, [9, 0])]
    )
    harness.deliver()
    harness.deliver((1, [9, 1]), (1, [9, 1]), (2, [9, 2]), (3, [2, 0]), (None, [9, 3]))
    expected = [
        *[(1, None, None, None)] * 2,
        *[(2, "arrived", 1, 1), (3, "stored", 2, 1), (None, None, None, None)],
    ]
    assert_same_rows(linking.read_links(spark, harness.table_path), expected)
