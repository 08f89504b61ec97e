"""Extract the main text of web pages with a two-pass block classifier (after Pomikálek, 2011).

The first pass classifies each block by link density, length and stop-word density. Short blocks
cannot be classified in isolation, so the second pass labels them from their nearest classified
neighbours. Semantic markup is used where available: blocks in menus, footers or comments are
dropped, and the boundaries of an ``<article>`` count as good neighbours, so a short first or last
paragraph is retained. On a page without one, the element containing the headline and its body text
is treated as the article.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from tallyplane.llm.batches import text_udf
from tallyplane.llm.html_blocks import (
    ARTICLE,
    CONTENT_ZONES,
    FURNITURE,
    UNMARKED,
    Block,
    split_blocks,
)
from tallyplane.llm.words import ALL_STOP_WORDS

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
SHORT = "short"


class BlockThresholds(NamedTuple):
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    max_link_density: float = 0.3
    max_content_link_density: float = 0.6
    stop_words: frozenset[str] = ALL_STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    keep_cols: Sequence[str] = ("page_id", "url"),
    thresholds: BlockThresholds = BlockThresholds(),
) -> DataFrame:
    """Return each page's ``keep_cols``, its main ``text`` and the text length ``n_chars``.

    A null or empty page, or one with no good block, yields an empty string. Pages are parsed in
    full, however long or malformed. Each input row produces exactly one output row, regardless of
    its other columns, and no shuffle is required.
    """
    extracted_df = pages.select(
        *keep_cols, main_text(html_col, thresholds).alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(
    page: Column | str, thresholds: BlockThresholds = BlockThresholds()
) -> Column:
    """Return a column of each page's good blocks, in order, separated by blank lines."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = (
            "\n\n".join(select_content_texts(split_blocks(html), thresholds))
            for html in pages.to_pylist()
        )
        return pa.array(texts, pa.string())

    return text_udf(lambda: extract_batch, "string")(page)


def select_content_texts(
    blocks: Sequence[Block], thresholds: BlockThresholds
) -> list[str]:
    """Return the text of each block classified as good.

    If the good blocks in content zones include the headline or at least a third of all good text,
    only those blocks are returned.
    """
    if all(block.zone not in CONTENT_ZONES for block in blocks):
        blocks = _mark_headline_container(list(blocks), thresholds)
    good_blocks = []
    for in_content, group in groupby(blocks, lambda block: block.zone in CONTENT_ZONES):
        group = list(group)
        labels = propagate_labels(
            classify_blocks(group, thresholds), edge=GOOD if in_content else BAD
        )
        good_blocks += [block for block, label in zip(group, labels) if label == GOOD]
    for zones in ((ARTICLE,), CONTENT_ZONES):
        zone_blocks = [block for block in good_blocks if block.zone in zones]
        if any(
            block.heading == "h1" for block in zone_blocks
        ) or 3 * _total_text_length(zone_blocks) >= _total_text_length(good_blocks):
            return [block.text for block in zone_blocks]
    return [block.text for block in good_blocks]


def _total_text_length(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _mark_headline_container(
    blocks: list[Block], thresholds: BlockThresholds
) -> list[Block]:
    """Mark the smallest element containing the headline and a third of the prose as the article.

    An element that includes the first block is treated as a page wrapper and left unmarked.
    """
    headline_indices = (
        i for i, b in enumerate(blocks) if b.heading == "h1" and b.zone == UNMARKED
    )
    if (start := next(headline_indices, None)) is None:
        return blocks
    labels = classify_blocks(blocks, thresholds)
    prose_lengths = [
        len(b.text) * (label in (GOOD, NEARLY_GOOD)) for b, label in zip(blocks, labels)
    ]
    prose_lengths[start], stop, depth = 0, start + 1, math.inf
    chars_needed = max(sum(prose_lengths) / 3, 1)
    while stop < len(blocks) and (
        chars_needed > 0 or blocks[stop].shared_depth >= depth
    ):
        depth = min(depth, blocks[stop].shared_depth)
        chars_needed = chars_needed - prose_lengths[stop]
        stop = stop + 1
    while start and blocks[start].shared_depth >= depth:
        start -= 1
    for i in range(start, stop) if start and chars_needed <= 0 else ():
        if blocks[i].zone == UNMARKED:
            blocks[i] = blocks[i]._replace(zone=ARTICLE)
    return blocks


def classify_blocks(blocks: Sequence[Block], thresholds: BlockThresholds) -> list[str]:
    """Label each block independently of its neighbours (first pass)."""
    return [_classify_block(block, thresholds) for block in blocks]


def _classify_block(block: Block, thresholds: BlockThresholds) -> str:
    in_content = block.zone in CONTENT_ZONES
    max_link_density = (
        thresholds.max_content_link_density
        if in_content
        else thresholds.max_link_density
    )
    if block.zone == FURNITURE or block.link_density > max_link_density:
        return BAD
    if block.text.startswith("©") or (not in_content and "©" in block.text):
        return BAD
    if len(block.text) < thresholds.short_length:
        ends_sentence = in_content and block.text.endswith((".", "!", "?"))
        return NEARLY_GOOD if block.heading or ends_sentence else SHORT
    words = block.text.lower().split(" ")
    stop_density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
    if (
        stop_density >= thresholds.high_stop_density
        and len(block.text) >= thresholds.long_length
    ):
        return GOOD
    if stop_density >= thresholds.low_stop_density or block.heading or in_content:
        return NEARLY_GOOD
    return BAD if len(block.text) >= thresholds.long_length else SHORT


def propagate_labels(labels: Sequence[str], edge: str) -> list[str]:
    """Resolve every label to good or bad (second pass), padding both ends with ``edge``.

    Unresolved blocks between two equal labels inherit that label. Between a good and a bad block,
    the good label extends through the nearly good block closest to the bad one.
    """
    padded = [edge, *labels, edge]
    resolved_indices = [i for i, label in enumerate(padded) if label in (GOOD, BAD)]
    for left, right in zip(resolved_indices, resolved_indices[1:]):
        gap = range(left + 1, right)
        if padded[left] == padded[right]:
            padded[left + 1 : right] = [padded[left]] * len(gap)
            continue
        label = BAD
        for i in gap if padded[left] == BAD else reversed(gap):
            label = padded[i] = GOOD if padded[i] == NEARLY_GOOD else label
    return padded[1:-1]
