"""Main text of web pages, found by how much text there is for each tag.

A page is read as a stream of parser events and cut into lines at block-level
tags. Prose has many characters for each tag, menus and lists of links have few.
The ratios are smoothed with a Gaussian, so that a short paragraph follows its
neighbours, and split into two clusters; the lines of the upper one vote with
their text for the element that holds the article. All of that element's text is
taken, short lines too, but for parts whose tag, role or class says that they
are something else. Such a name is not believed where the element holds the
article itself: themes also name the wrapper of a whole page after its sidebar.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr img".split()
)
NOT_TEXT = frozenset(
    "head title script style noscript template svg math canvas object iframe audio video button select "
    "textarea nav footer aside menu dialog".split()
)
HOLDS_ARTICLE = ("article", "main")
OTHER_PARTS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer cookie cookies consent notice notices alert popup modal newsletter "
    "subscribe signup share sharing social related recommended contentinfo complementary search dialog form "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper cookie-banner cookie-bar cookie-consent cookie-notice "
    "main-menu main-nav main-navigation nav-menu site-navigation site-footer page-footer left-sidebar right-sidebar "
    "sidebar-left sidebar-right widget-area newsletter-signup related-articles related-posts search-form "
    "share-buttons sharing-buttons social-links social-share".split()
)
HEADERS = frozenset("header masthead site-header".split())
COMMENTS = frozenset(
    "comment comments comment-list comment-section comments-area comments-section disqus disqus-thread respond replies".split()
)
SMOOTHING = 1.5
MOST = 0.9
HEADINGS = ("h2", "h3", "h4", "h5", "h6")
PARAGRAPH_RATIO, PROSE_RATIO = 5, 15  # characters for each tag from which text is prose, not links or labels


class PageLines(HTMLParser):
    """Lines of a page, each with its tags and the element it stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[str, int]] = [("", -1)]  # tag and parent of each block-level element
        self.lines: list[tuple[str, int, int]] = []  # text, tags, element
        self.other_parts: dict[int, str] = {}  # elements whose names say that they aren't the article
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element, left out
        self._unclosed: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()
        self._tags += 1
        if tag in VOID:
            return
        _, element, left_out = self._open[-1]
        attributes = dict(attrs)
        part = self._other_part(tag, attributes)
        left_out = left_out or tag in NOT_TEXT or "hidden" in attributes
        if tag in INLINE:
            left_out = left_out or bool(part)
        else:
            self.elements.append((tag, element))
            element = len(self.elements) - 1
            if part:
                self.other_parts[element] = part
        self._unclosed[tag] += 1
        self._open.append((tag, element, left_out))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self._tags += 1
        while self._unclosed[tag]:
            closed, *_ = self._open.pop()
            self._unclosed[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _other_part(self, tag: str, attributes: dict[str, str | None]) -> str:
        """What an element is by its tag and whole names, if not the article; else nothing."""
        if tag in ("html", "body"):
            return ""
        keys = ("class",) if tag in HOLDS_ARTICLE else ("class", "id", "role")
        words = " ".join(attributes.get(key) or "" for key in keys).lower().replace("_", "-").split()
        names = {word.rstrip("-0123456789") for word in words}
        if names & COMMENTS:
            return "comments"
        if tag in HOLDS_ARTICLE:
            return ""
        if tag == "header" or names & HEADERS:
            return "" if any(name in HOLDS_ARTICLE for name, *_ in self._open) else "header"
        return "other" if tag == "form" or names & OTHER_PARTS else ""

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._tags, self._open[-1][1]))
            self._tags = 1
        self._text = []


def smooth(values: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Weighted means of neighbours; at the ends, of those that there are."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(values, weights)[reach : reach + len(values)]
    return total / np.convolve(np.ones(len(values)), weights)[reach : reach + len(values)]


def dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Members of the upper of two clusters; all, if there is but one."""
    low, high = ratios.min(), ratios.max()
    while low < high:
        upper = ratios >= (low + high) / 2
        means = ratios[~upper].mean(), ratios[upper].mean()
        if means == (low, high):
            return upper
        low, high = means
    return np.ones(len(ratios), bool)


class LineSizes:
    """How much text, and how much of it dense, stands in each element of a page."""

    def __init__(self, page: PageLines, lines: list[tuple[str, int, int]]):
        self.page = page
        self.elements = np.array([element for *_, element in lines])
        self.sizes = np.array([len(text) for text, *_ in lines], float)
        self.ratios = self.sizes / np.array([tags for _, tags, _ in lines])
        self.size = self.inside(self.sizes)
        self.dense = self.inside(self.sizes * dense_lines(smooth(self.ratios)))

    def inside(self, values: np.ndarray) -> np.ndarray:
        """Sums of the lines' values for each element with all that it holds."""
        total = np.bincount(self.elements, values, len(self.page.elements))
        for element in range(len(total) - 1, 0, -1):  # an element comes after its parent
            total[self.page.elements[element][1]] += total[element]
        return total

    def article(self) -> int | None:
        """The element marked as an article that has the most dense text."""
        named = [
            e
            for e, (tag, _) in enumerate(self.page.elements)
            if tag in HOLDS_ARTICLE and self.size[e] and self.page.other_parts.get(e) != "comments"
        ]
        return max(named, key=lambda e: (self.dense[e], self.size[e], -e), default=None)


def with_parents(page: PageLines, element: int | None) -> set[int]:
    found = set()
    while element is not None and element >= 0:
        found.add(element)
        element = page.elements[element][1]
    return found


def held_by(page: PageLines, chosen: set[int]) -> np.ndarray:
    """Whether each element is a chosen one or inside of one."""
    held = np.zeros(len(page.elements), bool)
    for element, (_, parent) in enumerate(page.elements):
        held[element] = element in chosen or (parent >= 0 and held[parent])
    return held


def without_other_parts(page: PageLines) -> list[tuple[str, int, int]]:
    """Lines outside of parts that are named as something else than the article.

    A part is kept if it holds the article or most of the dense text. Comments can
    have more of it than their article, so they are kept only where they are all.
    A single line, such as the advert of a page cut off early, is no article.
    """
    text = LineSizes(page, page.lines)
    kept = with_parents(page, text.article())
    n_lines = text.inside(np.ones(len(page.lines)))
    for part, kind in page.other_parts.items():
        is_most = text.size[part] == text.size[0] if kind == "comments" else text.dense[part] > text.dense[0] / 2
        if is_most and n_lines[part] > 1:
            kept.add(part)
    left_out = held_by(page, page.other_parts.keys() - kept)
    return [line for line in page.lines if not left_out[line[2]]]


def article_lines(text: LineSizes) -> np.ndarray:
    """Which lines are the article's.

    Where no element is marked as one, it is the innermost with nearly all of the
    dense text, with the prose and headings that stand beside it.
    """
    page, article = text.page, text.article()
    if article is not None:
        return held_by(page, {article})[text.elements]
    tags = np.array([tag for tag, _ in page.elements])
    most = text.dense >= MOST * text.dense[0]
    chosen = int(np.flatnonzero(most & ~np.isin(tags, ("p", "li")))[-1])
    is_prose = text.ratios >= np.where(tags[text.elements] == "p", PARAGRAPH_RATIO, PROSE_RATIO)
    prose = text.inside(text.sizes * is_prose)
    beside = set(np.flatnonzero((prose > 0) & (2 * prose >= text.size)).tolist()) - with_parents(page, chosen)
    found = held_by(page, beside | {chosen})[text.elements] | is_prose
    for line in range(len(found) - 1, -1, -1):
        tag = tags[text.elements[line]]
        found[line] |= tag == "h1" or (tag in HEADINGS and found[line + 1 : line + 2].any())
    return found


def main_text(html: str) -> str:
    page = PageLines()
    page.feed(html)
    page.close()
    lines = without_other_parts(page) if page.lines and page.other_parts else page.lines
    if not lines:
        return ""
    return " ".join(line[0] for line, found in zip(lines, article_lines(LineSizes(page, lines)), strict=True) if found)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Character references are decoded, white space becomes one space, and lines are
    joined by one space. A missing page, or one without an article, gives an empty
    text. Broken or cut-off markup is read as far as it goes.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    found = pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
