"""Parse an HTML page into block-level elements and their text blocks, using the standard library parser."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that delimit a text block.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header li main menu nav ol p pre section select summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is never rendered as text.
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with its class, id and role tokens, plus fields populated during scoring."""

    tag: str
    parent: Element | None = field(default=None, repr=False)
    names: frozenset[str] = frozenset()
    classes: str = ""
    hidden: bool = False
    children: list[Element] = field(default_factory=list, repr=False)
    length: int = 0
    link_length: int = 0
    has_title: bool = False
    points: float = 0.0
    own_points: float = 0.0
    score: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_length / max(self.length, 1)

    def lineage(self, with_self: bool) -> Iterator[Element]:
        element = self if with_self or not self.parent else self.parent
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    element: Element
    text: str
    link_length: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (starting with the body) and the visible text blocks, both in document order."""
    parser = _PageParser()
    # Browsers treat marked sections as comments, but HTMLParser raises on unrecognized ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.elements, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body")]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._unseen: str | None = None
        self._in_link = False
        self._parts: list[str] = []
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            return
        if tag in _NON_TEXT_TAGS:
            self._unseen = tag
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            self._unseen = None if tag == self._unseen else self._unseen
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[tag]:
                while self._leave() != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            if self._in_link:
                self._link_length += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        element = Element(tag, self._current)
        if attributes:
            labels = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            element.names = frozenset(
                map(str.lower, _NAME_TOKEN_PATTERN.findall(labels))
            )
            element.classes = attributes.get("class") or ""
            element.hidden = "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        self._current.children.append(element)
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _leave(self) -> str:
        """Close the current element and any unclosed link, and return the element's tag."""
        tag, self._current, self._in_link = (
            self._current.tag,
            self._current.parent,
            False,
        )
        self._open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(self._current, text, self._link_length))
        self._parts, self._link_length = [], 0
