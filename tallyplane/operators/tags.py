"""Analytics over ``;``-separated tag lists.

A *piece* is a raw, non-empty substring between separators. A *tag* is a piece with surrounding
spaces trimmed. Case, tabs and Unicode form are preserved, and duplicates are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, split, trim

from tallyplane.operators.joins import lookup_join
from tallyplane.operators.ranking import (
    build_descending_order,
    top_k_per_group,
    top_k_rows,
)
from tallyplane.operators.tfidf import smoothed_idf
from tallyplane.workspace import materialize

TAG_SEPARATOR = ";"


def explode_pieces(rows: DataFrame, list_col: str) -> DataFrame:
    """Replace ``list_col`` with ``tag``, with one row per untrimmed, non-empty piece."""
    exploded = rows.withColumn("tag", F.explode(split(list_col, TAG_SEPARATOR)))
    return exploded.drop(list_col).filter(col("tag") != "")


def explode_tags(rows: DataFrame, list_col: str) -> DataFrame:
    """Replace ``list_col`` with ``tag``, with one row per trimmed, non-empty tag."""
    trimmed = explode_pieces(rows, list_col).withColumn("tag", trim("tag"))
    return trimmed.filter(col("tag") != "")


def count_tags(exploded_tags: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences of each ``tag`` as ``count_tag``, per group if keys are given."""
    return exploded_tags.groupBy(*keys, "tag").agg(count("*").alias("count_tag"))


def top_tags(
    rows: DataFrame, list_col: str, k: int, *, trim_first: bool = True
) -> DataFrame:
    """Return the ``k`` most frequent tags with their counts, breaking ties by ascending tag.

    If ``trim_first`` is False, pieces are counted untrimmed and trimmed only in the output, so
    ``"rock"`` and ``" rock"`` are ranked separately and can both appear as ``rock``.
    """
    explode = explode_tags if trim_first else explode_pieces
    top = top_k_rows(
        count_tags(explode(rows, list_col)),
        build_descending_order("count_tag", "tag"),
        k,
    )
    return top.withColumn("tag", trim("tag"))


def top_tag_per_group(rows: DataFrame, list_col: str, group_col: str) -> DataFrame:
    """Return each group's most frequent tag with its count, breaking ties by ascending tag."""
    counts = count_tags(explode_tags(rows, list_col), group_col)
    return top_k_per_group(
        counts, [group_col], build_descending_order("count_tag", "tag"), 1
    )


def top_tags_by_tfidf(
    rows: DataFrame, list_col: str, group_col: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` tags by TF-IDF, with groups as documents and tags as terms."""
    counts = count_tags(explode_tags(rows, list_col), group_col)
    counts = materialize(counts.withColumnRenamed("count_tag", "tf"))
    n_groups = rows.select(group_col).distinct().agg(count("*")).scalar()
    doc_freqs = counts.groupBy("tag").agg(count("*").alias("df"))
    doc_freqs = materialize(
        doc_freqs.withColumn("idf", smoothed_idf(n_groups, col("df")))
    )
    weights = lookup_join(
        counts, doc_freqs, ["tag"], usage=doc_freqs.drop("idf")
    ).select(group_col, "tag", "tf", (col("tf") * col("idf")).alias("tf_idf"))
    return top_k_per_group(
        weights, [group_col], build_descending_order("tf_idf", "tag"), k, "tag_no"
    )
