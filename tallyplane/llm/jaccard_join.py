"""Exact similarity self-join of texts on the Jaccard similarity of their word n-grams (shingles).

1. Texts with identical shingle sets are deduplicated, with the smallest id as the representative.
2. PartEnum signatures generate candidate pairs with no false negatives.
3. Candidates are verified against their texts, and matches are merged into connected components.

A skewed signature bucket, one shared by many sets, is not expanded into all pairs. Its members are
first compared with a single pivot, which resolves a cluster of near-duplicates in linear time. Only
pairs still in different components after that go through the bitmap filter, in bounded-size tiles.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
width forms a single shingle. A null or blank text has no shingles and matches nothing. Shingles are
compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, max_by, nvl, struct

from tallyplane.functions.fields import quote_name
from tallyplane.llm.batches import (
    list_array,
    lengths_to_offsets,
    run_lengths,
    slice_by_text_size,
)
from tallyplane.llm.components import (
    update_components,
    connected_components,
    with_component,
)
from tallyplane.llm.crowded_buckets import (
    generate_pivot_pairs,
    generate_filtered_pairs,
    find_unresolved_members,
)
from tallyplane.llm.pair_texts import join_pair_texts
from tallyplane.llm.partenum import PartEnum, find_signature_collisions
from tallyplane.llm.shingles import ShingleSets
from tallyplane.operators.joins import lookup_join
from tallyplane.workspace import ScratchSpace, materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
# Number of most frequent shingles that signatures avoid. Affects performance only, not results.
BOILERPLATE_SHINGLES = 1 << 17
# Initial limit on candidates per set in a tile. The quota grows until no candidates are truncated.
FIRST_QUOTA = 8
_QUOTA_GROWTH = 32


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    The threshold is inclusive, and texts are never truncated. Ids must be integers. Rows sharing an
    id are treated as one document with multiple texts, and a row with a null id gets a null
    component. Other columns are ignored, and empty input returns no rows.
    """
    with ScratchSpace() as scratch:
        similarity_join = _SimilarityJoin(
            docs, width, threshold, id_col, text_col, scratch
        )
        result_df = with_component(
            similarity_join.rows.select("id", "size"), similarity_join.components()
        )
        return materialize(result_df.toDF(id_col, "n_shingles", "component_id"))


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives, and the duplicates of each representative.

    Pairs have columns ``id``, ``other`` (the larger id) and ``jaccard``. Duplicates have ``id`` and
    the ``representative`` with the same shingle set. The number of pairs is quadratic in the size
    of a near-duplicate cluster, a cost that ``find_near_duplicate_groups`` avoids.
    """
    with ScratchSpace() as scratch:
        similarity_join = _SimilarityJoin(
            docs, width, threshold, id_col, text_col, scratch
        )
        return materialize(similarity_join.all_links()), materialize(
            similarity_join.copies()
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Among rows sharing an id, one whose text sorts last is kept. All rows with a null id are kept.
    """
    with ScratchSpace() as scratch:
        similarity_join = _SimilarityJoin(
            docs, width, threshold, id_col, text_col, scratch
        )
        ids_to_drop = materialize(
            similarity_join.components().select(col("id").alias(id_col))
        )
        id_counts = (
            similarity_join.rows.groupBy("id")
            .count()
            .filter("count > 1 AND id IS NOT NULL")
        )
        repeated_ids = materialize(id_counts.select(col("id").alias(id_col)))
    retained_df = lookup_join(docs, ids_to_drop, [id_col], "left_anti")
    if not repeated_ids.count():
        return retained_df
    max_text_row = max_by(
        struct(*map(quote_name, docs.columns)), nvl(col(text_col), lit(""))
    )
    deduped_df = (
        lookup_join(retained_df, repeated_ids, [id_col], "left_semi")
        .groupBy(id_col)
        .agg(max_text_row)
    )
    return lookup_join(retained_df, repeated_ids, [id_col], "left_anti").union(
        deduped_df.toDF("id", "r").select("r.*")
    )


class _SimilarityJoin:
    """Materialized intermediate results of a similarity self-join.

    ``rows`` summarizes the shingle set of each input row, and ``sets`` has one row per distinct
    set. ``pairs`` holds the candidates from small buckets, and ``crowded`` holds the members of
    skewed buckets.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        id_col: str,
        text_col: str,
        scratch: ScratchSpace,
    ):
        if width < 1:
            raise ValueError("A shingle needs at least one word")
        self._width = width
        self._scheme = PartEnum(threshold)
        self._scratch = scratch
        texts = docs.select(col(id_col).cast("long"), text_col).toDF("id", "text")
        self._texts = texts.dropna()
        self.rows = scratch.store(_summarize_shingle_sets(texts, width))
        self._linkable = self.rows.filter("id IS NOT NULL AND size > 0")
        distinct_sets = self._linkable.groupBy("digest", "size", "bitmap").agg(
            F.min("id").alias("id"), count("*").alias("n_rows")
        )
        self.sets = scratch.store(distinct_sets)

        total_shingles = self.rows.agg(F.sum("size")).first()[0] or 0
        collisions = find_signature_collisions(
            self._texts, self._scheme, width, self._boilerplate(), total_shingles
        )
        collisions = scratch.store(collisions.join(self.sets, "id", "left_semi"))
        other_ids = self.sets.select(col("id").alias("other"))
        pairs = collisions.filter("id < other").join(other_ids, "other", "left_semi")
        self.pairs = pairs.select("id", "other")
        self.crowded = collisions.filter("bucket IS NOT NULL").select("bucket", "id")

    def copies(self) -> DataFrame:
        """Map each ``id`` with the same shingle set as a smaller id to its ``representative``."""
        representatives = self.sets.filter("n_rows > 1").selectExpr(
            "digest", "id AS representative"
        )
        members = lookup_join(
            self._linkable, self._scratch.store(representatives), ["digest"]
        )
        return members.filter("id != representative").select("id", "representative")

    def all_links(self) -> DataFrame:
        """Return every pair of representatives that meets the similarity threshold."""
        scratch = self._scratch
        members = find_unresolved_members(
            self.crowded.withColumn("component", col("id")), scratch
        )
        candidates = generate_filtered_pairs(
            members, self.sets, self._scheme, math.inf, scratch
        )
        return self._verify(self.pairs.union(candidates.drop("more")))

    def components(self) -> DataFrame:
        """Return the ``component`` of every ``id`` that is connected to a smaller id.

        The loop ends once no tile has truncated its candidates. At that point, every pair that
        shares a signature but spans two components has been ruled out.
        """
        scratch = self._scratch
        edges = self._verify(
            self.pairs.union(generate_pivot_pairs(self.crowded, scratch))
        ).drop("jaccard")
        components = connected_components(edges.union(self.copies()), scratch)
        members = self.crowded
        quota = FIRST_QUOTA
        has_more = self.crowded.count() > 0
        while has_more:
            labelled_members = with_component(members, components)
            members = find_unresolved_members(labelled_members, scratch)
            candidates = scratch.store(
                generate_filtered_pairs(
                    members, self.sets, self._scheme, quota, scratch
                )
            )
            n_pairs, has_more = candidates.agg(count("*"), F.max("more")).first()
            if (
                n_pairs
                and (
                    edges := scratch.store(self._verify(candidates.drop("more")))
                ).count()
            ):
                components = update_components(
                    components, edges.drop("jaccard"), scratch
                )
            quota *= _QUOTA_GROWTH
        return components

    def _boilerplate(self) -> np.ndarray:
        shingle_counts = (
            self.rows.select(explode("recurring").alias("shingle"))
            .groupBy("shingle")
            .count()
        )
        top_shingles = shingle_counts.orderBy(desc("count"), "shingle").limit(
            BOILERPLATE_SHINGLES
        )
        return top_shingles.toArrow()["shingle"].to_numpy().view(np.uint64)

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that meet the threshold, joining their texts in one shuffle."""
        width, scheme = self._width, self._scheme
        pair_texts = join_pair_texts(candidates, self._texts, self._scratch)

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_by_text_size(
                    batch["id_text"], batch["other_text"]
                ):
                    yield _verify_candidate_pairs(batch[row_slice], width, scheme)

        return pair_texts.mapInArrow(
            verify_batches, "id long, other long, jaccard double"
        )


def _summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute the size, digest and bitmap of each text's shingle set.

    The first row of each slice also lists the shingles that recur across the slice's texts, which
    avoids a separate pass to detect boilerplate.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_text_size(batch["text"]):
                sets = ShingleSets.of(batch["text"][row_slice], width)
                sorted_hashes = np.sort(sets.hashes).view(np.int64)
                counts = run_lengths(sorted_hashes)
                recurring = sorted_hashes[lengths_to_offsets(counts)[:-1][counts > 2]]
                columns = {
                    "id": batch["id"][row_slice],
                    "size": sets.sizes,
                    "digest": sets.digests(),
                    "bitmap": sets.bitmaps(),
                    "recurring": list_array(
                        recurring, [0] + [len(recurring)] * len(sets.sizes)
                    ),
                }
                yield pa.record_batch(columns)

    schema = "id long, size long, digest binary, bitmap binary, recurring array<long>"
    return texts.mapInArrow(summarize_batches, schema)


def _verify_candidate_pairs(
    pairs: pa.RecordBatch, width: int, scheme: PartEnum
) -> pa.RecordBatch:
    left, right = (
        ShingleSets.of(pairs[name], width) for name in ("id_text", "other_text")
    )
    intersections = (
        np.intersect1d(a, b, assume_unique=True)
        for a, b in zip(left.each(), right.each())
    )
    intersection_sizes = np.fromiter(map(len, intersections), np.int64)
    union_sizes = left.sizes + right.sizes - intersection_sizes
    jaccard = pa.array(intersection_sizes / union_sizes.clip(1))
    scored_pairs = pairs.select(["id", "other"]).append_column("jaccard", jaccard)
    return scored_pairs.filter(
        (intersection_sizes > 0)
        & (
            union_sizes - intersection_sizes
            <= scheme.max_difference(left.sizes, right.sizes)
        )
    )
