"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from tallyplane.llm.queries import SCHEMAS
from tallyplane.workspace import create_local_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch en ch ung ein keit ü ä ge be pf tz".split(),
    "fr": "eau é è ou ai oi ment eux que ç tre elle".split(),
}
FUNCTION_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "die", "und"],
    "fr": ["le", "la", "et"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id size count n score kept verdict guess matches lang_pred component bucket pool offset "
    "payload content original label features r _salt _count _table_doc_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "1234 5678 !?",
    "It's  they'll\n\n\nwe've   'S ''s",
    "naïve café  au  lait　\nÉ İ ß é à ,",
    "日本語のテキスト。😀😀 \U0001f1e9\U0001f1ea",
    "nul\x00byte \x1c \x85 end\r\n",
    "<|endoftext|> is ordinary text",
]


def generate_text(seed, n_words, lang="en"):
    """Generate synthetic text that resembles ``lang`` to a model, with 12 words per line."""
    rng, words = random.Random(seed), []
    for position in range(1, n_words + 1):
        if rng.random() < 0.3:
            word = rng.choice(FUNCTION_WORDS[lang])
        else:
            word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        words.append(
            word + (".\n" if position % 12 == 0 or position == n_words else " ")
        )
    return "".join(words).strip()


def make_documents_df(spark, texts, ids=None, langs=None):
    """Create a documents DataFrame with three partitions. IDs default to 0, 1, 2, ..."""
    ids, langs = range(len(texts)) if ids is None else ids, langs or [None] * len(texts)
    rows = [
        (i, text, lang, None, None)
        for i, text, lang in zip(ids, texts, langs, strict=True)
    ]
    return create_local_df(spark, rows, SCHEMAS["documents"]).repartition(3)


def with_conflicting_columns(df):
    """Add string columns that collide with internal column names, plus one with a dotted name."""
    names = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
