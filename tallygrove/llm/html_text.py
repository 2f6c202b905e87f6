"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and its points propagate to its ancestors with decaying weights.
A container's score is discounted by its link density. The top-scoring container is selected, along with any
siblings that score well or look like prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.llm.columns import sanitize_text
from tallygrove.llm.html_tree import HEADINGS, Block, Element, parse_page
from tallygrove.llm.runtime import ship_library

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies dialog disclaimer foot footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply respond share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Tags and class, id or role keywords that indicate an article.
_ARTICLE_TAGS = frozenset(["article", "main"])
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Tags that hold or group text within an article, and so are never candidates for the article container.
_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption li ol p pre tbody thead tr ul".split()
)

_COMMA = re.compile("[,،、，]")
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_LENGTH = 25
_PROSE_LENGTH = 80
_SIBLING_SCORE_RATIO = 0.2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text`` and its ``n_chars``, in one pass without a shuffle.

    Blocks are joined with newlines in document order. Null pages and pages without an article yield empty text.
    Malformed HTML is parsed much as browsers do, and there is no limit on page length or depth. Ties go to the
    first container. Each input row yields one output row; existing ``text`` and ``n_chars`` columns are overwritten.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([extract_article(html.as_py()) for html in column], column.type)

    ship_library(pages.sparkSession)
    extracted = pages.withColumn("text", extract(sanitize_text("html"))).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_page(html)
    boilerplate = _with_descendants(elements, set(_find_boilerplate(elements, blocks)))
    blocks = [block for block in blocks if block.element not in boilerplate]
    if not blocks:
        return ""
    _score_elements(elements, blocks)
    candidate = max(elements, key=lambda element: element.score)
    if not candidate.score:
        return ""
    best = _expand_to_container(candidate)
    selected = _with_descendants(
        elements,
        {best, *_find_article_siblings(best, _SIBLING_SCORE_RATIO * candidate.points)},
    )
    link_lists = _with_descendants(
        elements, {element for element in selected - {best} if _is_link_list(element)}
    )
    return "\n".join(
        block.text
        for block in blocks
        if block.element in selected and block.element not in link_lists
    )


def _with_descendants(elements: list[Element], selected: set[Element]) -> set[Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _with_ancestors(elements: list[Element], selected: set[Element]) -> set[Element]:
    for element in reversed(elements[1:]):
        if element in selected:
            selected.add(element.parent)
    return selected


def _has_article_markup(element: Element) -> bool:
    return element.tag in _ARTICLE_TAGS or not element.names.isdisjoint(_ARTICLE_WORDS)


def _is_marked_article(element: Element) -> bool:
    return _has_article_markup(element) and element.names.isdisjoint(_BOILERPLATE_WORDS)


def _find_boilerplate(
    elements: list[Element], blocks: list[Block]
) -> Iterator[Element]:
    """Yield boilerplate elements, excluding wrappers around the whole article and the title in the article header."""
    with_title = _with_ancestors(
        elements, {block.element for block in blocks if block.element.tag == "h1"}
    )
    with_main = _with_ancestors(
        elements, {element for element in elements if element.tag == "main"}
    )
    with_article = _with_ancestors(
        elements, set(filter(_has_article_markup, with_title))
    )
    in_article = _with_descendants(elements, set(filter(_is_marked_article, elements)))
    for element in elements:
        is_header = element.tag == "header" or "header" in element.names
        if element.hidden:
            yield element
        elif is_header and element in with_title and element in in_article:
            yield from (child for child in element.children if child not in with_title)
        elif element.tag in _BOILERPLATE_TAGS or not element.names.isdisjoint(
            _BOILERPLATE_WORDS
        ):
            if element not in with_main and (is_header or element not in with_article):
                yield element


def _score_elements(elements: list[Element], blocks: list[Block]) -> None:
    for block in blocks:
        length = len(block.text)
        link_length = min(block.link_length, len(block.text))
        points = (
            min(length / _FULL_PARAGRAPH_LENGTH, 1)
            + len(_COMMA.findall(block.text))
            + min(length / 100, 3)
        )
        points *= 1 - link_length / length
        block.element.length += length
        block.element.link_length += link_length
        # Treat an element without nested blocks as a paragraph, regardless of its tag.
        lineage = block.element.lineage(
            with_self=bool(block.element.children) or _is_marked_article(block.element)
        )
        containers = (
            element
            for element in islice(lineage, 16)
            if element.tag not in _PARAGRAPH_TAGS
        )
        for container, weight in zip(containers, _ANCESTOR_WEIGHTS, strict=False):
            container.points += weight * points
            container.own_points += points if weight == 1 else 0
    for element in reversed(elements):
        element.has_title |= element.tag == "h1" and element.length > 0
        if element.points:
            element.score = _content_score(element) * (1 - element.link_density)
        if parent := element.parent:
            parent.length += element.length
            parent.link_length += element.link_length
            parent.has_title |= element.has_title


def _content_score(element: Element) -> float:
    """Return the element's points, boosted for article markup and for paragraphs directly below the title.

    An untitled list of many small containers, such as a comment thread, is capped at the points of two of them.
    """
    article_signals = _is_marked_article(element) + (
        element.tag in _ARTICLE_TAGS and element.has_title
    )
    if not (article_signals or element.has_title):
        max_child_points = max((child.points for child in element.children), default=0)
        return min(element.points, element.own_points + 2 * max_child_points)
    has_title_child = any(
        child.length < element.length and _is_title(child) for child in element.children
    )
    return (
        element.points
        + article_signals * (10 + element.points / 2)
        + has_title_child * 4 * element.own_points
    )


def _innermost(element: Element) -> Element:
    """Return the deepest element that contains all the text of ``element``."""
    while inner := next(
        (child for child in element.children if child.length == element.length), None
    ):
        element = inner
    return element


def _is_title(element: Element) -> bool:
    return element.has_title and _innermost(element).tag == "h1"


def _expand_to_container(best: Element) -> Element:
    """Return the article element enclosing ``best``, falling back to the outermost wrapper with the same text."""
    best = next(
        (
            element
            for element in best.lineage(with_self=True)
            if element.tag == "article"
        ),
        best,
    )
    while (
        best.tag not in _ARTICLE_TAGS
        and best.parent
        and best.parent.length == best.length
    ):
        best = best.parent
    return best


def _find_article_siblings(best: Element, min_points: float) -> Iterator[Element]:
    """Yield the siblings of ``best`` in the same article. If ``best`` has an article tag, only a title qualifies."""
    for sibling in best.parent.children if best.parent else ():
        if _is_title(sibling):
            if not best.has_title:
                yield sibling
        elif best.tag not in _ARTICLE_TAGS and sibling.link_density < 0.25:
            is_prose = sibling.tag in _PARAGRAPH_TAGS and (
                sibling.length >= _PROSE_LENGTH or not sibling.link_length
            )
            same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
            # Count only direct paragraphs, to distinguish an article continuation from a list of comments.
            scores_well = _innermost(sibling).own_points >= min_points
            # A container that already has a title is only continued by siblings with matching or article markup.
            may_continue = (
                same_markup or not best.has_title or _is_marked_article(sibling)
            )
            if (
                is_prose
                or (same_markup and (best.classes or best.tag == "section"))
                or (scores_well and may_continue)
            ):
                yield sibling


def _is_link_list(element: Element) -> bool:
    return (
        element.tag in ("div", "ol", "section", "table", "ul")
        and element.link_density > 0.75
    )
