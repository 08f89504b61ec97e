"""Heuristic quality filters: threshold rules compiled into one projection of built-in functions.

The signals follow the heuristics of Rae et al. (2021). Words are delimited by ASCII whitespace.
Lines are delimited by line feeds, and only lines containing at least one word are counted.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyplane.functions.fields import bind_once
from tallyplane.llm.words import ALL_STOP_WORDS

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
COUNT_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Ratio signals available to rules, as (numerator, denominator) count names.
RATIO_SIGNALS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


class Rule(NamedTuple):
    """Inclusive bounds that a count or ratio signal must satisfy for a text to pass."""

    signal: str
    lowest: float = 0.0
    highest: float = float("inf")


BASE_RULES = (Rule("n_words", lowest=20), Rule("repeat_word_share", highest=0.3))
RULES = (
    *BASE_RULES,
    Rule("mean_word_length", lowest=3, highest=10),
    Rule("symbols_per_word", highest=0.1),
    Rule("letter_share", lowest=0.5),
    Rule("capital_share", highest=0.4),
    Rule("stop_word_share", lowest=0.04),
    Rule("stutter_share", highest=0.25),
    Rule("dup_line_share", highest=0.5),
    Rule("bullet_line_share", highest=0.9),
    Rule("ellipsis_line_share", highest=0.5),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return each row's id, text counts, ``failed_rules`` (signal names) and ``kept`` flag.

    Null or empty text has counts of 0, and a ratio with a zero denominator is 0, so the default
    rules reject it. There is no maximum length. Bounds are inclusive. Rows are evaluated
    independently of their id, so duplicate rows give duplicate results. Other columns are ignored.
    """
    results = docs.select(
        id_col, evaluate_rules(col(text_col), rules, stop_words)
    ).toDF("id", "verdict")
    return results.select(col("id").alias(id_col), "verdict.*")


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns. See ``apply_rules``."""
    return docs.filter(evaluate_rules(col(text_col), rules, stop_words)["kept"])


def evaluate_rules(
    text: Column, rules: Sequence[Rule], stop_words: Collection[str]
) -> Column:
    """Return a struct column with the text's counts, ``failed_rules`` and ``kept``."""

    def add_rule_results(counts: Column) -> Column:
        failures = [
            when(~_compute_signal(counts, signal).between(lower, upper), signal)
            for signal, lower, upper in rules
        ]
        failed = array_compact(array(*failures).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    text = coalesce(text, lit(""))
    parts = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    return bind_once(
        bind_once(parts, lambda p: _counts(text, p["words"], p["lines"], stop_words)),
        add_rule_results,
    )


def _compute_signal(counts: Column, name: str) -> Column:
    if name not in RATIO_SIGNALS:
        return counts[name]
    numerator, denominator = RATIO_SIGNALS[name]
    return coalesce(try_divide(counts[numerator], counts[denominator]), lit(0.0))


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_lines": size(lines),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•]"))),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs at least twice in the text.

    Most texts take the fast path because all their n-gram hashes are distinct. Otherwise, the
    n-grams themselves are sorted so that duplicates are adjacent.
    """

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(get(ngrams, i + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", ngram_at(start)).alias("words"), start.alias("start")
        )

    n_ngrams = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_ngrams)
    hashes = transform(starts, lambda start: xxhash64(ngram_at(start)))
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            bind_once(
                bind_once(
                    sort_array(transform(starts, build_ngram_struct)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )
