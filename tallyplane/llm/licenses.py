"""Licence scan: the Dice coefficient of word bigrams against templates, in built-in functions only.

A notice is usually a small part of its text, so each line, sentence and paragraph is compared, and
the whole text too. Two exact bounds spare nearly all comparisons:

- Sets of sizes a <= b reach a coefficient of at most 2a / (a + b), which rules out templates much
  shorter or longer than a segment.
- A match must share so many bigrams with its template that it holds one of the template's longest
  words. Texts and segments with none of these anchors are passed over.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    from_json,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyplane.llm.license_templates import TEMPLATES

MIN_DICE = 0.75
_WORD_PATTERN = "[a-z0-9]+"
_SPELLING_REPLACEMENT = ("licenc", "licens")
# What ends a line, a sentence and a paragraph. An empty line may carry comment marks.
_SEGMENT_DELIMITERS = (r"\n", r"(?<=[.!?])\s", r"\n[ \t\r#*/;-]*+\n")
_TEMPLATES_SCHEMA = "array<struct<license: string, bigrams: array<string>>>"
_MATCHES_SCHEMA = "array<struct<license: string, dice: double>>"

Bigrams = set[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each row's id, its best matching ``license`` with that ``dice``, and all ``licenses`` found.

    Text is compared as lower-case runs of ASCII letters and digits, so case, punctuation, wrapping
    and comment marks do not matter. A segment counts for its best template only, if that reaches
    ``min_dice``. Ties go to the licence whose name sorts first. A text without a match, such as a
    null or empty one, gets two nulls and an empty list. Texts are scanned whole and rows one by
    one, whatever their ids. Other columns are ignored.
    """
    found = docs.select(id_col, license_matches(col(text_col), templates, min_dice))
    return found.toDF("id", "matches").select(
        col("id").alias(id_col),
        get("matches", 0)["license"].alias("license"),
        get("matches", 0)["dice"].alias("dice"),
        array_sort(array_distinct("matches.license")).alias("licenses"),
    )


def license_matches(
    text: Column, templates: Iterable[tuple[str, str]], min_dice: float
) -> Column:
    """The ``license`` and ``dice`` of each matching segment of the text, best first."""
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    compiled = [(name, _template_bigrams(wording)) for name, wording in templates]
    anchors = sorted(
        {
            word
            for _, bigrams in compiled
            for word in _select_anchor_words(bigrams, min_dice)
        }
    )
    entries = [
        {"license": name, "bigrams": sorted(map(" ".join, b))} for name, b in compiled
    ]
    table = from_json(lit(json.dumps(entries)), _TEMPLATES_SCHEMA)

    def has_anchor(words: Column) -> Column:
        return exists(words, lambda word: word.isin(anchors))

    def best_match(bigrams: Column) -> Column:
        def dice(template: Column, shared: Column) -> Column:
            return 2 * shared / (size(bigrams) + size(template["bigrams"]))

        def within_size_bounds(template: Column) -> Column:
            return (
                dice(template, least(size(bigrams), size(template["bigrams"])))
                >= min_dice
            )

        def scored(template: Column) -> Column:
            shared = size(array_intersect(bigrams, template["bigrams"]))
            return struct(
                template["license"].alias("license"),
                dice(template, shared).alias("dice"),
            )

        scores = transform(F.filter(table, within_size_bounds), scored)
        return get(
            _sort_matches_by_score(
                F.filter(scores, lambda match: match["dice"] >= min_dice)
            ),
            0,
        )

    segments = array_distinct(
        concat(array(text), *(split(text, e) for e in _SEGMENT_DELIMITERS))
    )
    candidates = F.filter(transform(segments, _words), has_anchor)
    matches = _sort_matches_by_score(
        array_compact(transform(transform(candidates, _bigrams), best_match))
    )
    return when(has_anchor(_words(text)), matches).otherwise(
        array().cast(_MATCHES_SCHEMA)
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(
        replace(lower(text), *map(lit, _SPELLING_REPLACEMENT)), lit(_WORD_PATTERN), 0
    )


def _bigrams(words: Column) -> Column:
    seconds = F.slice(words, 2, size(words))
    return array_distinct(
        transform(seconds, lambda word, i: concat_ws(" ", words[i], word))
    )


def _sort_matches_by_score(matches: Column) -> Column:
    def compare(a: Column, b: Column) -> Column:
        by_name = when(a["license"] < b["license"], -1).when(
            a["license"] > b["license"], 1
        )
        by_dice = when(a["dice"] > b["dice"], -1).when(a["dice"] < b["dice"], 1)
        return coalesce(by_dice, by_name, lit(0))

    return array_sort(matches, compare)


def _template_bigrams(wording: str) -> Bigrams:
    bigrams = set(
        pairwise(
            re.findall(_WORD_PATTERN, wording.lower().replace(*_SPELLING_REPLACEMENT))
        )
    )
    if not bigrams:
        raise ValueError(f"A template needs at least two words: {wording!r}")
    return bigrams


def _select_anchor_words(bigrams: Bigrams, min_dice: float) -> list[str]:
    """The template's longest words, so many that its other bigrams cannot make a match."""
    anchors, rest = [], bigrams
    while 2 * len(rest) / (len(rest) + len(bigrams)) >= min_dice:
        anchors.append(
            max(sorted({word for bigram in rest for word in bigram}), key=len)
        )
        rest = {bigram for bigram in rest if anchors[-1] not in bigram}
    return anchors
