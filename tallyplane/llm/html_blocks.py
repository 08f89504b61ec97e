"""Split an HTML page into text blocks, each tagged with the page zone it belongs to."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Page zones: a block is inside an element marked as an article, as main content or as boilerplate
# (FURNITURE), or it is unmarked.
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
UNMARKED = "unmarked"
CONTENT_ZONES = (ARTICLE, MAIN)

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset("audio button canvas object select svg template video".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Start tags that implicitly close an open element of the same name, whose end tag may be omitted.
_AUTO_CLOSING_TAGS = frozenset("a dd dt li p td th tr".split())
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Tags, classes, ids or roles that mark article content (exact match only).
_ARTICLE_NAMES = frozenset("article articlebody".split())
# Names with these prefixes describe the layout (e.g. "has-sidebar"), not the element itself.
_LAYOUT_PREFIXES = ("has-", "no-", "with-")

# Matches a comment or declaration, a raw text element, or a tag. Every alternative can also
# terminate at the end of the input, so a match never backtracks.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\b[^>]*>?|\Z)
        | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[a-z]+")
# Decimal character references this long are invalid, and the longest exceed Python's int
# conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """The text between block-level tags.

    ``link_density`` is the fraction of the text inside links, and ``heading`` is the enclosing
    heading tag, if any. ``shared_depth`` is the number of ancestor elements shared with the
    previous block.
    """

    text: str
    link_density: float
    zone: str
    heading: str
    shared_depth: int


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    A form, or a wrapper named after an adjacent sidebar, is treated as boilerplate until the
    headline is found inside it. Its zone is then replaced by ``headline_zone``.
    """

    tag: str = ""
    zone: str = UNMARKED
    headline_zone: str = UNMARKED
    in_link: bool = False
    heading: str = ""
    hidden: bool = False


def split_blocks(page: str) -> list[Block]:
    """Return the page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        parser.text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Builds blocks from tag and text events. Unclosed elements are closed with their parent."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._first = self._open[0]
        self._chars = self._link_chars = self._depth = self._shared_depth = 0
        self._after_break = self._has_headline = False

    def text(self, raw_text: str) -> None:
        element = self._open[-1]
        if not raw_text or element.hidden:
            return
        text = (
            html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._parts.append(text)
        if n_chars := len(text.strip()):
            if not self._chars:
                self._first, self._shared_depth = element, self._depth
            self._depth = len(self._open) - 1
            self._chars += n_chars
            self._link_chars += n_chars * element.in_link
            self._after_break = False

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _AUTO_CLOSING_TAGS and self._is_innermost(tag):
            self.end_tag(tag)
        if (
            tag == "h1"
            and not self._has_headline
            and self._open[-1].headline_zone != FURNITURE
        ):
            self._open = [
                element._replace(zone=element.headline_zone) for element in self._open
            ]
            self._has_headline = True
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._open.append(_create_child_element(self._open[-1], tag, attributes))
            self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._depth = min(self._depth, len(self._open) - 1)

    def end_block(self) -> None:
        if self._chars:
            text = " ".join("".join(self._parts).split())
            density = self._link_chars / self._chars
            first = self._first
            self.blocks.append(
                Block(text, density, first.zone, first.heading, self._shared_depth)
            )
        self._parts, self._chars, self._link_chars = [], 0, 0

    def _is_innermost(self, tag: str) -> bool:
        """Return whether ``tag`` starts a sibling element. Links and paragraphs never nest."""
        return self._open[-1].tag == tag or (
            tag in ("a", "p") and self._open_tags[tag] > 0
        )


def _create_child_element(parent: _Element, tag: str, attribute_text: str) -> _Element:
    matches = _ATTRIBUTE.findall(attribute_text.lower()) if attribute_text else ()
    attributes = {name: "".join(values) for name, *values in matches}
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )
    in_link = parent.in_link or (tag == "a" and "href" in attributes)
    child = parent._replace(tag=tag, in_link=in_link, hidden=parent.hidden or is_hidden)
    if tag not in _BLOCK_TAGS or tag in ("html", "body"):
        return child
    zone, headline_zone = _classify_zones(parent, tag, attributes)
    heading = tag if tag in _HEADING_TAGS else ""
    return child._replace(zone=zone, headline_zone=headline_zone, heading=heading)


def _classify_zones(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> tuple[str, str]:
    names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    non_layout_names = " ".join(
        name for name in names if not name.startswith(_LAYOUT_PREFIXES)
    )
    has_boilerplate_name = not _BOILERPLATE_NAMES.isdisjoint(
        _NAME_PART.findall(non_layout_names)
    )

    def resolve_zone(parent_zone: str, is_boilerplate: bool) -> str:
        if tag == "header" and parent_zone in CONTENT_ZONES:
            return parent_zone
        if tag != "main" and (parent_zone == FURNITURE or is_boilerplate):
            return FURNITURE
        if parent_zone == ARTICLE or not _ARTICLE_NAMES.isdisjoint([tag, *names]):
            return ARTICLE
        return MAIN if "main" in (tag, *names) else parent_zone

    return (
        resolve_zone(
            parent.zone,
            tag in _BOILERPLATE_TAGS or tag == "form" or has_boilerplate_name,
        ),
        resolve_zone(parent.headline_zone, tag in _BOILERPLATE_TAGS),
    )
