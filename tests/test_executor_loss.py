"""Tests that results are unchanged by repeated shuffle output loss, simulating executor failures."""

import threading
from contextlib import contextmanager

import pytest

from tallyplane.operators import blocks, joins
from tallyplane.plans import catalogue, regression, vectors
from tests.helpers import assert_same_rows

NUM_EXECUTOR_LOSSES = 30


@contextmanager
def losing_shuffle_output(spark, interval=0.1):
    """Periodically unregister all shuffle output to force Spark to recompute stages."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def unregister_shuffle_output():
        for _ in range(NUM_EXECUTOR_LOSSES):
            if stop_event.wait(interval):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=unregister_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        catalogue.play_chart,
        catalogue.all_tag_leaders,
        regression.fold_errors,
        vectors.pair_distances,
        vectors.neighbor_graph,
    ],
)
def test_recomputed_stages_give_the_same_result(spark, odd_dir, monkeypatch, query):
    expected = query(spark, odd_dir).collect()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    with losing_shuffle_output(spark):
        assert_same_rows(query(spark, odd_dir), expected)
