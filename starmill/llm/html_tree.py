"""Parse HTML into a tree of block elements and their visible text, flagging boilerplate elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# HTML elements that start a new block of text.
BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)

# HTML elements without an end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes, whose end tags are optional in HTML.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Elements whose content is not prose.
IGNORED_TAGS = set(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "fieldset", "footer", "form", "menu", "nav"}
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)

# Class/id keywords that indicate an article, and those that start a layout modifier (e.g. "has-sidebar").
ARTICLE_KEYWORDS = set("article content entry main post story".split())
LAYOUT_KEYWORDS = {"has", "no", "with", "without"}

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python's int conversion rejects thousands of digits; such character references are out of range anyway.
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, with statistics populated during scoring."""

    tag: str
    parent: Element | None
    names: str = ""
    is_article: bool = False
    is_furniture: bool = False
    is_leaf: bool = True
    has_headline: bool = False
    characters: int = 0
    linked: int = 0
    own_points: float = 0
    points: float = 0

    @property
    def link_density(self) -> float:
        return self.linked / self.characters if self.characters else 0


class Block(NamedTuple):
    """A run of text directly inside ``element``; ``linked`` is the number of characters inside links."""

    element: Element
    text: str
    linked: int


class _OpenTag(NamedTuple):
    tag: str
    block: Element
    is_skipped: bool
    is_link: bool
    within: str


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its block elements (parents first) and text blocks (in document order)."""
    builder = _TreeBuilder()
    builder.feed(
        OVERSIZED_CHARREF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    builder.close()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", None)]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("", self.elements[0], False, False, "")]
        self._open_counts = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                (current := self._open[-1].block.tag) == "p"
                or current in HEADING_TAGS
                or current in tags_to_close
            ):
                self.handle_endtag(current)
        if tag in VOID_TAGS:
            if tag == "br":
                self._end_block()
                self._open[-1].block.is_leaf = False
            return

        parent, attributes = self._open[-1], dict(attrs)
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".strip()
        tokens = _tokenize_names(names)
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_skipped = parent.is_skipped or is_hidden or tag in IGNORED_TAGS
        block = parent.block
        is_boilerplate = _is_boilerplate(tag, attributes.get("role"), tokens, parent)
        if tag in BLOCK_TAGS:
            block.is_leaf = False
            is_article = (
                tag in ("article", "main")
                or attributes.get("role") == "main"
                or bool(tokens & ARTICLE_KEYWORDS)
            )
            block = Element(tag, block, names, is_article, is_boilerplate)
            self.elements.append(block)
        elif is_boilerplate:
            is_skipped = True
        is_link = "href" in attributes if tag == "a" else parent.is_link
        self._open.append(
            _OpenTag(
                tag,
                block,
                is_skipped,
                is_link,
                tag if tag in ("article", "main") else parent.within,
            )
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            if tag in ("p", "br"):
                self.handle_data(" ")
            return
        while True:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.is_skipped:
            self._pieces.append(data)
            self._linked += len(data) if current.is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(self._open[-1].block, text, self._linked))
            self._pieces, self._linked = [], 0


def _is_boilerplate(
    tag: str, role: str | None, tokens: set[str], parent: _OpenTag
) -> bool:
    # Avoid false positives: heading ids repeat the heading text, and page-level classes describe the layout.
    if (
        tag in ("html", "body", "main")
        or tag in HEADING_TAGS
        or parent.block.tag in HEADING_TAGS
    ):
        return False
    is_page_header = (
        (tag == "header" or "header" in tokens)
        and not parent.within
        and not tokens & ARTICLE_KEYWORDS
    )
    is_comment = tag == parent.within == "article"
    has_marker = (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or bool(tokens & BOILERPLATE_KEYWORDS)
    )
    return is_page_header or is_comment or has_marker


def _tokenize_names(names: str) -> set[str]:
    tokens = set()
    for name in names.split():
        for token in map(str.lower, NAME_TOKEN_PATTERN.findall(name)):
            if token in LAYOUT_KEYWORDS:
                break
            tokens.add(token)
    return tokens
