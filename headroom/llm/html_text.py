"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010)."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from headroom.llm.texts import apply_text_udf

# HTML tags grouped by their role in the page structure.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FORM_CONTROL_TAGS = frozenset("button datalist label legend select textarea".split())
SKIPPED_TAGS = FORM_CONTROL_TAGS | frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd details dt figcaption hr li p pre summary th tr".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | PARAGRAPH_TAGS
    | {"dl", "fieldset", "figure", "menu", "ol", "table", "ul"}
)

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad adbox ads adslot adunit advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    discussion footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply search share sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry post story".split())

_ATTRIBUTE_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as has-sidebar or comments-open describe page state rather than the element itself.
_PAGE_STATE = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*|comments-(?:open|closed)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
HEADLINE_BONUS = 4
MAX_LEAD_LINES = 3


def extract_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add a `text` column with the main content of each page, its blocks joined by single spaces.

    Each page is parsed into lines. Text-to-tag ratios are smoothed over `sigma` lines and clustered
    into dense and sparse lines. The region with the most dense text is kept in full, including its
    headings and short paragraphs. Link text and marked boilerplate (menus, ads, comments, etc.) do
    not count towards the ratio.

    Null, empty or textless pages yield an empty string, and malformed HTML is parsed on a best-effort
    basis. Ties between regions go to the first. Rows are processed independently, with no shuffle.
    """
    return pages.withColumn(
        "text",
        apply_text_udf(
            lambda html: parse_main_text(html.decode(errors="replace"), sigma),
            "string",
            html_col,
        ),
    )


def parse_main_text(html: str, sigma: float = 1.0) -> str:
    page = _PageParser(html)
    # The square root keeps a few very long blocks from making ordinary paragraphs look sparse.
    ratios = np.sqrt([line.weight / max(1, line.tags) for line in page.lines])
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, sigma)
    is_dense = (smoothed >= cluster_threshold(smoothed[ratios > 0])) & (ratios > 0)
    return " ".join(
        line.text
        for line in _select_content_lines(
            page, [page.lines[i] for i in np.flatnonzero(is_dense)]
        )
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the two-cluster k-means boundary. One centroid is fixed at zero because a page may be all content."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


class _Element:
    """An HTML element and the state it inherits from its ancestors."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: _Element | None,
        first_line: int,
    ) -> None:
        tokens = (
            _tokenize_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        self.tag = tag
        self.parent = parent
        self.look = (tag, attributes.get("class"))
        self.lines = range(first_line, first_line)
        self.block = self if tag in BLOCK_TAGS else parent.block
        self.container = self if tag in CONTAINER_TAGS else parent.container
        self.article = self if tag == "article" else parent and parent.article
        self.is_main = tag == "main" or attributes.get("role") == "main"
        self.in_main = self.is_main or tag == "article" or (parent and parent.in_main)
        self.is_content = self.in_main or bool(tokens & ARTICLE_KEYWORDS)
        self.in_link = (tag == "a" and "href" in attributes) or (
            parent and parent.in_link
        )
        self.unread = (
            tag in SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
            or (parent and parent.unread)
        )
        is_page_header = (tag == "header" or "header" in tokens) and not (
            self.is_content or parent.is_content
        )
        is_reply = tag == "article" and parent.article
        self.furniture = bool(
            tag in BOILERPLATE_TAGS
            or tokens & BOILERPLATE_KEYWORDS
            or is_page_header
            or is_reply
        )
        self.in_inline_furniture = tag not in BLOCK_TAGS and (
            self.furniture or parent.in_inline_furniture
        )


def _tokenize_attributes(attributes: dict[str, str | None]) -> set[str]:
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return {
        token.lower()
        for token in _ATTRIBUTE_TOKEN.findall(_PAGE_STATE.sub("", attribute_text))
    }


@dataclass
class _Line:
    number: int
    text: str
    tags: int
    links: int
    unlinked: int
    element: _Element
    furniture: bool = False

    @property
    def weight(self) -> int:
        return 0 if self.furniture else self.unlinked

    @property
    def is_mostly_links(self) -> bool:
        return self.links > 0 and 4 * self.unlinked < len(self.text)


class _PageParser(HTMLParser):
    """Split a page into text lines at block boundaries, counting the tags opened since the previous line."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.lines: list[_Line] = []
        self.elements = [_Element("html", {}, None, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._tags = 0
        self._links = 0
        self._unlinked = 0
        self.feed(html)
        self.close()
        self._close_through(self.elements[0])
        self._mark_furniture()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            block = self._current.block
            is_next_item = block.tag == tag and tag in ("li", "td", "th", "tr")
            if (
                is_next_item or (block.tag == "p" and tag != "br")
            ) and self._current.unread == block.unread:
                self._close_through(block)
        self._tags += 1
        self._links += tag == "a"
        if tag not in VOID_TAGS:
            self._current = _Element(tag, dict(attrs), self._current, len(self.lines))
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            if tag in ("p", "br"):
                self._end_line()
            return
        element = self._current
        closes_blocks = tag in BLOCK_TAGS or tag in SKIPPED_TAGS
        while element.tag != tag and (closes_blocks or element.tag not in BLOCK_TAGS):
            element = element.parent
        if element.tag == tag:
            self._close_through(element)

    def handle_data(self, data: str) -> None:
        element = self._current
        if not (element.unread or element.in_inline_furniture):
            self._pieces.append(data)
            self._unlinked += 0 if element.in_link else len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as a browser does; the inherited method raises on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def _close_through(self, element: _Element) -> None:
        if element.tag in BLOCK_TAGS:
            self._end_line()
        while self._current is not element.parent:
            self._current.lines = range(self._current.lines.start, len(self.lines))
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            counts = self._tags, self._links, self._unlinked
            self.lines.append(
                _Line(len(self.lines), text, *counts, self._current.block)
            )
            self._tags = 0
        self._pieces, self._links, self._unlinked = [], 0, 0

    def _mark_furniture(self) -> None:
        """Flag boilerplate, exempting wrappers that contain the main element, or a headline and most of the text."""
        wrapper = next((element for element in self.elements if element.is_main), None)
        while wrapper:
            wrapper.furniture, wrapper = False, wrapper.parent
        cum_chars = np.cumsum([0, *(line.unlinked for line in self.lines)])
        cum_headlines = np.cumsum(
            [0, *(line.element.tag == "h1" for line in self.lines)]
        )
        for element in self.elements[1:]:
            start = element.lines.start
            end = element.lines.stop
            if (
                element.furniture
                and cum_headlines[end] > cum_headlines[start]
                and end - start > 1
            ):
                element.furniture = (
                    2 * (cum_chars[end] - cum_chars[start]) <= cum_chars[-1]
                )
            element.furniture = element.furniture or element.parent.furniture

        has_main = _has_main_content_markup(
            [
                line
                for line in self.lines
                if line.unlinked and not line.element.furniture
            ]
        )
        link_flags = [False, *(line.is_mostly_links for line in self.lines), False]
        for line, prev_is_link, is_link, next_is_link in zip(
            self.lines, link_flags, link_flags[1:], link_flags[2:]
        ):
            is_menu = (
                is_link
                and (prev_is_link or next_is_link or line.links > 2)
                and line.element.tag != "h1"
            )
            line.furniture = (
                line.element.furniture
                or is_menu
                or (has_main and not line.element.in_main)
            )


def _has_main_content_markup(lines: list[_Line]) -> bool:
    """Return whether text outside `main` and `article` elements can be discarded.

    Teasers and replies often use `article` too, so an article without a headline must contain more
    text than any other container that has a headline or is marked as content.
    """
    char_counts = Counter()
    headline_containers = set()
    for line in lines:
        element = line.element
        if element.in_main and (element.tag == "h1" or not element.article):
            return True
        char_counts[element.article or element.container] += line.unlinked
        if element.tag == "h1" and element.container.tag not in ("html", "body"):
            headline_containers.add(element.container)
    candidates = [
        container
        for container in char_counts
        if container.is_content or container in headline_containers
    ]
    return bool(candidates and max(candidates, key=char_counts.get).in_main)


def _select_content_lines(page: _PageParser, dense_lines: list[_Line]) -> list[_Line]:
    """Return the lines of the container with the most dense text, preceded by its headline and lead."""
    lines = [line for line in page.lines if not line.furniture]
    headline_indices = [i for i, line in enumerate(lines) if line.element.tag == "h1"]
    scores = Counter()
    for line in dense_lines:
        scores[_find_container(line)] += line.weight
    headline_containers = {
        _find_container(line) for i in headline_indices for line in lines[i + 1 : i + 2]
    }
    region = max(
        scores,
        key=lambda elem: scores[elem]
        * (HEADLINE_BONUS if elem in headline_containers else 1),
    )

    has_similar_siblings = (
        sum(
            elem.parent is region.parent and elem.look == region.look for elem in scores
        )
        > 1
    )
    is_section_or_has_class = region.tag == "section" or region.look[1]
    if (
        has_similar_siblings
        and not region.article
        and (is_section_or_has_class or region.parent.is_content)
    ):
        region = region.parent
    indices = [i for i, line in enumerate(lines) if line.number in region.lines]
    if region.tag in ("html", "body"):
        # No element delimits the article, so bound it by the first and last dense or top-level lines.
        dense_line_numbers = {line.number for line in dense_lines}
        indices = [
            i
            for i in indices
            if lines[i].number in dense_line_numbers
            or lines[i].element.container is region
        ]
    first, last = indices[0], indices[-1]
    headline_idx = max((i for i in headline_indices if i <= last), default=first)
    shares_parent = (
        region.parent
        and region.parent.tag != "body"
        and lines[headline_idx].number in region.parent.lines
    )
    if 0 < first - headline_idx <= (1 + MAX_LEAD_LINES if shares_parent else 1):
        first = headline_idx
    return lines[first : last + 1]


def _find_container(line: _Line) -> _Element:
    """Return the line's enclosing article, or else the nearest container that spans multiple lines."""
    container = line.element.container
    if container.article:
        return container.article
    while len(container.lines) < 2 and container.parent:
        container = container.parent.container
    return container
