"""Test the license scan against brute-force scoring of every segment and template pair."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from tallyplane.llm import queries
from tallyplane.llm.license_templates import TEMPLATES
from tallyplane.llm.licenses import MIN_DICE, scan_licenses
from tests.helpers import assert_same_rows, get_physical_plan, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def bigrams(text):
    return set(
        pairwise(re.findall("[a-z0-9]+", text.lower().replace("licenc", "licens")))
    )


TEMPLATE_BIGRAMS = [(name, bigrams(template_text)) for name, template_text in TEMPLATES]


def brute_force_match(text, min_dice):
    delimiters = (r"\Z", r"\n", r"(?<=[.!?])\s", r"\n[ \t\r#*/;-]*\n")
    matches = []
    for segment in map(
        bigrams,
        {part for delimiter in delimiters for part in re.split(delimiter, text or "")},
    ):
        neg_dice, name = min(
            (-2 * len(segment & template) / (len(segment) + len(template)), n)
            for n, template in TEMPLATE_BIGRAMS
        )
        if -neg_dice >= min_dice:
            matches.append((neg_dice, name))
    if not matches:
        return None, None, []
    return min(matches)[1], -min(matches)[0], sorted({name for _, name in matches})


@pytest.mark.parametrize("min_dice", [0.4, MIN_DICE, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    # Perturb the notices by dropping and adding words, then embed them in synthetic text.
    for seed, (_, template_text) in enumerate(TEMPLATES * 3):
        words = [
            word for word in template_text.split() if rng.random() > 0.1 * (seed % 3)
        ]
        notice = " ".join(words + ["and", "more", "words"][: seed % 4])
        texts.append(
            f"{generate_text(seed, 15)}\n{notice}\n{generate_text(-seed, seed % 20)}"
        )
    result_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, texts)), min_dice=min_dice
    )
    assert_same_rows(
        result_df,
        [(i, *brute_force_match(text, min_dice)) for i, text in enumerate(texts)],
    )


def test_detects_notices_regardless_of_formatting(spark):
    mit_text = max(
        (template_text for name, template_text in TEMPLATES if name == "MIT"), key=len
    )
    # The copyright holder and the code in these notices are fictitious.
    header = textwrap.indent(textwrap.fill(mit_text.upper(), 60), "# ")
    cases = {
        f"# (c) Example Ltd\n#\n{header}\n\nprint(1)": ["MIT"],
        "Copyright 2020 Example Ltd. All rights reserved.": [
            "LicenseRef-all-rights-reserved"
        ],
        f"{generate_text(0, 100_000)}\nreleased under the MIT licence": ["MIT"],
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.": [
            "CC-BY-4.0",
            "CC-BY-NC-4.0",
        ],
        "She studied at MIT and lost her driving license under the bridge.": [],
    }
    result_df = scan_licenses(make_documents_df(spark, list(cases))).select(
        "doc_id", "licenses"
    )
    assert_same_rows(result_df, list(enumerate(cases.values())))


def test_handles_ties_duplicate_rows_and_empty_input(spark):
    templates = [("B", "free to use"), ("A", "Free to use!")]
    docs_df = make_documents_df(spark, ["free to use"] * 3, ids=[1, 1, None])
    assert_same_rows(
        scan_licenses(docs_df, templates), [(i, "A", 1.0, ["A"]) for i in (1, 1, None)]
    )
    assert_same_rows(
        scan_licenses(docs_df, []), [(i, None, None, []) for i in (1, 1, None)]
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs_df, [("A", "free")])


def test_document_licenses_query(spark, sample_dir):
    result_df = queries.document_licenses(spark, sample_dir)
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    docs = read_rows(sample_dir, "documents")
    expected = [
        (doc["doc_id"], *brute_force_match(doc["text"], MIN_DICE)) for doc in docs
    ]
    assert len({row[1] for row in expected}) > 3
    assert_same_rows(result_df, expected)
