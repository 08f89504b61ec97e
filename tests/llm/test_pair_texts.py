"""Test joining texts to candidate pairs against a nested-loop reference."""

import pytest

from tallyplane.llm import pair_texts
from tallyplane.operators import joins
from tallyplane.workspace import ScratchSpace, create_local_df
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_map_side_replication_is_bounded_for_hot_keys(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(pair_texts, "COPIES_PER_TEXT", 5)
    max_copy_counts = []
    original_send = pair_texts._sent_by_readers

    def spy_send(requests_df, texts_df):
        max_copy_counts.append(
            requests_df.groupBy("owner").count().agg({"count": "max"}).first()[0]
        )
        return original_send(requests_df, texts_df)

    monkeypatch.setattr(pair_texts, "_sent_by_readers", spy_send)
    texts = [(i, f"text {i}") for i in range(300)] + [
        (0, "second"),
        (0, "second"),
        (7, ""),
    ]
    pairs = [(hot_key, i) for hot_key in (0, 1) for i in range(hot_key + 1, 100)]
    pairs += [(7, 8), (7, 8), (200, 201), (0, 999), (202, 999)]
    expected = {
        (left_id, right_id, left_text, right_text)
        for left_id, right_id in pairs
        for left_text in (text for i, text in texts if i == left_id)
        for right_text in (text for i, text in texts if i == right_id)
    }
    with ScratchSpace() as scratch:
        result_df = pair_texts.join_pair_texts(
            create_local_df(spark, pairs, "id long, other long"),
            create_local_df(spark, texts, "id long, text string"),
            scratch,
        )
        assert_same_rows(result_df, sorted(expected))
    assert max(max_copy_counts) <= 5
