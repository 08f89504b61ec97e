"""Skew-aware join of candidate pairs to their two texts.

Most texts are not in any pair. If the pairs are too large to broadcast, a Bloom filter drops those
texts before the shuffle. Most remaining texts are in only a few pairs, so the task that reads one
replicates it for each pair. The pivot of a large cluster is a hot key, with one pair per cluster
member. Those pairs are first repartitioned across all tasks, and each task replicates the text for
its own pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, expr

from tallyplane.operators.joins import (
    apply_bloom_filter,
    fits_broadcast,
    lookup_join,
    get_shuffle_partitions,
)
from tallyplane.workspace import ScratchSpace

# Maximum copies of a text made by the task that reads it. Affects performance only, not results.
COPIES_PER_TEXT = 1024


def join_pair_texts(
    pairs: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each distinct (``id``, ``other``) pair with its ``id_text`` and ``other_text``.

    ``texts`` must have columns ``id`` and ``text``. An ID with several distinct texts produces one
    row per text. Pairs with a missing text are dropped.
    """
    texts = texts.toDF("owner", "text")
    endpoints_df = scratch.store(
        pairs.distinct().withColumn("owner", explode(array("id", "other")))
    )
    hot_keys_df = (
        endpoints_df.groupBy("owner")
        .count()
        .filter(col("count") > COPIES_PER_TEXT)
        .select("owner")
    )
    if not hot_keys_df.count():
        joined_df = _sent_by_readers(endpoints_df, texts)
    else:
        hot_keys_df = scratch.store(hot_keys_df)
        cold_endpoints_df = scratch.store(
            lookup_join(endpoints_df, hot_keys_df, ["owner"], "left_anti")
        )
        hot_texts_df = scratch.store(_sent_by_readers(hot_keys_df, texts).distinct())
        repartitioned_df = endpoints_df.repartition(
            get_shuffle_partitions(endpoints_df), "id", "other"
        )
        hot_joined_df = lookup_join(repartitioned_df, hot_texts_df, ["owner"])
        joined_df = _sent_by_readers(cold_endpoints_df, texts).unionByName(
            hot_joined_df
        )
    pair_texts_df = joined_df.groupBy("id", "other").agg(
        expr("collect_set(if(owner = id, text, NULL)) AS id_text"),
        expr("collect_set(if(owner = other, text, NULL)) AS other_text"),
    )
    for col_name in ("id_text", "other_text"):
        pair_texts_df = pair_texts_df.withColumn(col_name, explode(col_name))
    return pair_texts_df


def _sent_by_readers(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the materialized DataFrame ``wanted`` to ``texts`` on ``owner``, adding ``text``."""
    if fits_broadcast(wanted):
        return texts.join(broadcast(wanted), "owner")
    return lookup_join(
        apply_bloom_filter(texts, wanted.select("owner")), wanted, ["owner"]
    )
