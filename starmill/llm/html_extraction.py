"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors
with decreasing weight. An ancestor's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that appear to be part of the same article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.html_tree import HEADING_TAGS, Block, Element, parse_page
from starmill.llm.rows import text_or_empty
from starmill.llm.tasks import Columns, map_slices, repartition_if_small
from starmill.llm.words import sanitize_utf8

# Paragraph-level elements, which are never treated as an article container.
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "figure",
    "figcaption",
}

COMMAS = re.compile("[,،、，]")
COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |readers' )?(comments?|replies)( \(\d+\))?:?", re.IGNORECASE
)

CHARACTERS_PER_POINT = 100
MAX_LENGTH_POINTS = 3

# Paragraphs shorter than this get a prorated base score.
FULL_PARAGRAPH_CHARS = 25

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Score multipliers for a container marked as an article, and for an article element with the page's headline.
ARTICLE_FACTOR = 2
HEADLINE_FACTOR = 20

SIBLING_SCORE_RATIO = 0.2
MAX_SIBLING_LINK_DENSITY = 0.25

# Containers inside the article that exceed this link density are treated as menus.
MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts and reader comments are
    removed. Text blocks are joined with a space in document order. A null, empty or textless page yields
    an empty string, and malformed markup is repaired much as a browser would. Rows are processed
    independently, regardless of their ids, and large inputs are not shuffled.
    """

    def extract_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch["page_id"], batch["url"], [
            extract_article_text(html)
            for html in sanitize_utf8(batch["html"]).to_pylist()
        ]

    source = repartition_if_small(
        pages.select("page_id", "url", text_or_empty("html").alias("html"))
    )
    texts = map_slices(
        source, extract_batch, "page_id long, url string, text string", by="html"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Return the article text of one page. Runs in linear time, regardless of nesting depth."""
    elements, blocks = parse_page(html)
    blocks = _remove_boilerplate(elements, blocks)
    if not blocks:
        return ""
    _accumulate_element_stats(elements, blocks)
    selected = _select_article_elements(max(elements, key=_score_element), elements)
    for element in elements:
        if element.parent in selected and not _is_menu(element):
            selected.add(element)
    return " ".join(block.text for block in blocks if block.element in selected)


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop text blocks inside boilerplate elements and sections that start with a comments heading.

    The boilerplate flag is ignored on page wrappers: elements containing the headline and most of the text,
    or an article and all of the text. This handles forms that enclose a whole page, and unclosed menus.
    """
    text_lengths = Counter()
    article_ancestors = set()
    dropped = set()
    for element, text, _ in blocks:
        text_lengths[element] += len(text)
    for element in reversed(elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
        element.parent.has_headline |= element.has_headline or element.tag in (
            "h1",
            "main",
        )
        if (
            element.is_article and not element.is_furniture
        ) or element in article_ancestors:
            article_ancestors.add(element.parent)
    first_children = {
        element
        for previous, element in pairwise(elements)
        if element.parent is previous
    }
    for element, text, _ in blocks:
        if (
            element.tag in HEADING_TAGS
            and element in first_children
            and COMMENTS_HEADING.fullmatch(text)
        ):
            element.parent.is_furniture = True

    page_length = text_lengths[elements[0]]
    for element in elements:
        length = text_lengths[element]
        is_wrapper = (
            2 * length > page_length
            if element.has_headline
            else length == page_length and element in article_ancestors
        )
        if element.parent in dropped or (element.is_furniture and not is_wrapper):
            dropped.add(element)
    return [block for block in blocks if block.element not in dropped]


def _accumulate_element_stats(elements: list[Element], blocks: list[Block]) -> None:
    for block in blocks:
        length = len(block.text)
        link_chars = min(block.linked, len(block.text))
        block.element.characters += length
        block.element.linked += link_chars
        score = min(length / FULL_PARAGRAPH_CHARS, 1) + min(
            length / CHARACTERS_PER_POINT, MAX_LENGTH_POINTS
        )
        score += len(COMMAS.findall(block.text))
        block.element.own_points += score * (1 - link_chars / length)

    containers: dict[Element, Element] = {}
    for element in elements:
        # Treat a text-only div as a paragraph.
        is_text_only_div = (
            element.tag == "div" and element.is_leaf and not element.is_article
        )
        is_paragraph = element.tag in PARAGRAPH_TAGS or is_text_only_div
        containers[element] = ancestor = (
            containers[element.parent] if is_paragraph else element
        )
        for weight in ANCESTOR_WEIGHTS if element.own_points else ():
            ancestor.points += element.own_points * weight
            if (ancestor := ancestor.parent) is None:
                break

    for element in reversed(elements[1:]):
        element.parent.characters += element.characters
        element.parent.linked += element.linked


def _score_element(element: Element) -> float:
    factor = (
        HEADLINE_FACTOR
        if element.tag == "article" and element.has_headline
        else ARTICLE_FACTOR
    )
    return (
        element.points
        * (1 - element.link_density)
        * (factor if element.is_article else 1)
    )


def _select_article_elements(
    candidate: Element, elements: list[Element]
) -> set[Element]:
    """Return the top candidate, or its enclosing ``article`` element, plus siblings from the same article.

    If these cover all of the parent's text, the search continues with the parent's siblings.
    """
    if candidate.link_density == 1:
        return set()
    min_score = SIBLING_SCORE_RATIO * _score_element(candidate)
    children = defaultdict(list)
    for element in elements:
        if element.characters:
            children[element.parent].append(element)
    ancestor = candidate
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    candidate, allowed_tags = ancestor or candidate, PARAGRAPH_TAGS

    def is_article_part(sibling: Element) -> bool:
        if candidate.tag in ("article", "main"):
            return sibling.tag == candidate.tag and _score_element(sibling) >= min_score
        has_allowed_tag = sibling.tag in (
            HEADING_TAGS if candidate.is_article else allowed_tags
        )
        return (
            has_allowed_tag
            or _score_element(sibling) >= min_score
            or _has_same_tag_and_names(sibling, candidate)
        )

    while True:
        siblings = children[candidate.parent]
        selected = {
            candidate,
            *(
                s
                for s in siblings
                if s.link_density <= MAX_SIBLING_LINK_DENSITY and is_article_part(s)
            ),
        }
        if (
            len(selected) < len(siblings)
            or candidate.parent is None
            or candidate.tag in ("article", "main")
        ):
            return selected
        candidate, allowed_tags = candidate.parent, HEADING_TAGS


def _has_same_tag_and_names(left: Element, right: Element) -> bool:
    return (bool(left.names) or left.tag == "section") and (left.tag, left.names) == (
        right.tag,
        right.names,
    )


def _is_menu(element: Element) -> bool:
    return (
        element.tag in ("div", "section", "ul", "ol", "table")
        and element.link_density > MAX_LINK_DENSITY
    )
