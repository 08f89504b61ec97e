"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyplane.llm import queries
from tallyplane.llm.html_blocks import split_blocks
from tallyplane.llm.html_text import (
    BAD,
    GOOD,
    NEARLY_GOOD,
    SHORT,
    BlockThresholds,
    extract_main_text,
    select_content_texts,
    propagate_labels,
)
from tallyplane.workspace import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, read_rows
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns

FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
LINKS_HTML = "".join(f'<li><a href="/{word}">{word}</a>' for word in OTHER.split()[:8])


def extract_texts(page):
    return select_content_texts(split_blocks(page), BlockThresholds())


def test_falls_back_to_block_classification_without_semantic_markup():
    keywords = " ".join(word for word in OTHER.split() if len(word) > 4)
    page = (
        f"<div><ul>{LINKS_HTML}</ul></div><div>Sign in</div><h1>A title</h1><div>{FIRST}</div>"
        f"<div>Short aside.</div><div>{SECOND}</div><div>Print</div><div>{keywords}</div>"
        f'<div><a href="/next">{OTHER}</a></div><div>&copy; 2024 {OTHER}</div>'
    )
    assert extract_texts(page) == ["A title", FIRST, "Short aside.", SECOND]


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</p></aside>",
        "<footer><p>{}</footer>",
        "<form><label>{}</label><textarea><p>x</textarea></form>",
        '<div class="cookie-notice">{}</div>',
        "<div class='box ad'><p>{}</div>",
        "<section id=comments><article><p>{}</p></article></section>",
        '<div role="complementary">{}</div>',
        '<p style="display: none">{}</p>',
        "<p hidden>{}",
        '<script>var t = "</p>{}";</script>',
        "<STYLE>{}</STYLE>",
        "<!-- <p>{} -->",
    ],
)
@pytest.mark.parametrize("frame", ["article", "div"])
def test_removes_boilerplate_elements_containing_prose(furniture, frame):
    page = f"<{frame}><p>{FIRST}</p>{furniture.format(OTHER)}<p>{SECOND}</p></{frame}>"
    assert extract_texts(page) == [FIRST, SECOND]


def test_keeps_short_blocks_in_article_and_drops_outside_content():
    page = (
        f'<body class="has-sidebar"><header>Site</header><div>{OTHER}</div><article><header>'
        f"<h1>Title</h1></header><p>{FIRST}<ul><li>One<li>Two</ul><p>The end</article><p>{OTHER}"
    )
    assert extract_texts(page) == ["Title", FIRST, "One", "Two", "The end"]


def test_prefers_article_over_main_unless_article_is_teaser():
    page = f"<main><article><h1>Title</h1>{FIRST}</article>{f'<p>{OTHER}' * 5}</main>"
    assert extract_texts(page) == ["Title", FIRST]
    page = f"<main><p>{FIRST}<p>{SECOND}</main><ul>{LINKS_HTML}</ul><article>Read on</article>"
    assert extract_texts(page)[:2] == [FIRST, SECOND]


def test_falls_back_to_headline_container_without_article():
    page = (
        f"<div><ul>{LINKS_HTML}</ul></div><div>{OTHER}</div><div><div><div><h1>Title</h1></div><p>Lead"
        f"</p><div><p>{FIRST}</div><div><p>{SECOND}<p>The end</div></div><div><p>{OTHER}"
    )
    assert extract_texts(page) == ["Title", "Lead", FIRST, SECOND, "The end"]


@pytest.mark.parametrize(
    "wrapper", ["form", "div class=content-sidebar", "article id=comments-open"]
)
def test_keeps_article_inside_boilerplate_like_wrapper(wrapper):
    page = f"<header><h1>Site</h1></header><{wrapper}><h1>Title</h1><p>{FIRST}<aside>{OTHER}"
    assert extract_texts(page) == ["Title", FIRST]


def test_handles_entities_whitespace_and_inline_tags():
    page = '<main><p title="a>b"> 1 &lt; 2 &amp;amp;\n\t<b>caf</b>&eacute;&#x21;&nbsp; 3 < 4'
    page += "<br>on<br> <br>New"
    assert extract_texts(page) == ["1 < 2 &amp; café! 3 < 4 on", "New"]


@pytest.mark.parametrize(
    ("labels", "edge", "expected"),
    [
        ([GOOD, SHORT, SHORT, GOOD], BAD, [GOOD] * 4),
        ([BAD, NEARLY_GOOD, BAD], GOOD, [BAD] * 3),
        ([SHORT, NEARLY_GOOD, SHORT, GOOD, SHORT], BAD, [BAD, GOOD, GOOD, GOOD, BAD]),
        ([GOOD, SHORT, NEARLY_GOOD, SHORT, BAD], BAD, [GOOD, GOOD, GOOD, BAD, BAD]),
        ([SHORT], GOOD, [GOOD]),
        ([], BAD, []),
    ],
)
def test_ambiguous_blocks_inherit_neighbor_labels(labels, edge, expected):
    assert propagate_labels(labels, edge) == expected


@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&;# a", *"<p </p> <!-- <h1> <main> <![ &#".split()])
    )
)
def test_malformed_html_yields_nonempty_normalized_blocks(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_texts("".join(fragments))
    )


@pytest.mark.parametrize(
    "part", ["<div>", "<a b='", "<!--", "<script ", "</x>", "<p a= ", "1"]
)
def test_pathological_pages_parse_in_linear_time(part):
    assert extract_texts(f"<p>{FIRST}</p>&#{part * 100_000}") == [FIRST]


def test_handles_null_empty_duplicate_and_long_pages(spark):
    long_page = f"<p>{FIRST}</p>" * 10_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "v", FIRST),
        (None, "v", FIRST),
        (3, "w", long_page),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, queries.SCHEMAS["pages"])
    )
    texts = ["", "", FIRST, FIRST, "\n\n".join([FIRST] * 10_000)]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert_same_rows(
        extract_main_text(pages_df.selectExpr("*", "1 AS text", "2 AS n_chars")),
        expected,
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_query(spark, sample_dir):
    result_df = queries.page_texts(spark, sample_dir)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    rows_by_id = collect_by_id(result_df)
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert rows_by_id[page["page_id"]].text == "\n\n".join(filter(None, blocks))
