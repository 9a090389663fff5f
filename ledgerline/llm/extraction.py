"""The main text of web pages, by the ratio of text to tags.

The standard library's parser streams a page's events into lines, one for each block of text. The ratios of text to tags per
line are smoothed with a Gaussian and split by a threshold; lines above it mark where the content is. The article around them,
or else the block that encloses them all, is returned without what its markup or names call menus, adverts, forms, comments and
the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big br button canvas cite code data del dfn em font i img ins kbd label mark math noscript object q s samp script
select small span strike strong style sub sup svg template textarea time tt u var wbr""".split())
UNCLOSED = frozenset("p li dt dd tr td th thead tbody tfoot option optgroup rt rp".split())  # their end tags are often left out
NOT_TEXT = frozenset("script style noscript template head title svg math iframe object canvas audio video select textarea button".split())
ASIDE = frozenset("nav aside footer form menu dialog".split())
MAIN = frozenset("article main".split())
PAGE = frozenset(["", "html", "body"])
ENCLOSING = PAGE | frozenset("div section center td".split())
#: Names of classes, ids and roles that mark what isn't the article
NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb
breadcrumbs sidebar aside widget widgets footer masthead cookie cookies consent gdpr notice notices notification alert newsletter subscribe subscription
signup login search searchbox comment comments commentlist disqus respond replies share sharing social related recommended popup modal overlay toolbar
pagination pager complementary contentinfo dialog form""".split())
#: What follows such a name in a compound that still means the same: "comment-list", but not "form-factor"
PARTS = frozenset("""area bar block body bottom box btn button buttons center column container content footer form group header heading holder icon icons
inner item items label left link links list main menu message outer panel post posts primary right row secondary section slot text title top unit wrap
wrapper""".split())
HIDDEN, MARKED = 2, 1  # how an element stands apart: never text, or by what its markup calls it
HEADINGS = frozenset("h1 h2".split())
SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines
CHUNK = 1 << 16


@dataclass
class Line:
    text: list[str]
    tags: int
    apart: int
    main: int | None
    element: int
    linked: int = 0


class Lines(HTMLParser):
    """Blocks of text in page order, each with its number of tags, whether it stands apart, and the article it lies in."""

    def __init__(self, kept: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, int, int | None, int]] = [("", 0, None, 0)]  # tag, how it stands apart, number of its article, own number
        self.elements: list[tuple[str, int]] = [("", -1)]  # tag and parent of each, in page order
        self.marked: list[int] = []  # elements that their markup sets apart
        self.kept = kept  # elements that stay although their markup would set them apart
        self.mains = 0
        self.block()

    def block(self) -> None:
        _, apart, main, element = self.open[-1]
        self.lines.append(Line([], 0, apart, main, element))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.close_unclosed("p")
        if tag in UNCLOSED:
            self.close_unclosed(tag)
        _, apart, main, parent = self.open[-1]
        if tag in NOT_TEXT or tag not in ("html", "body", "main") and hidden(attrs):
            apart = HIDDEN
        elif tag not in VOID and (tag in ASIDE or tag == "header" and main is None or tag not in ("html", "body", "main") and set_apart_by_name(attrs)):
            if len(self.elements) not in self.kept:
                apart = max(apart, MARKED)
                self.marked.append(len(self.elements))
        if tag in MAIN and not apart and main is None:
            self.mains += 1
            main = self.mains
        if tag not in VOID:
            self.open.append((tag, apart, main, len(self.elements)))
            self.elements.append((tag, parent))
        if tag not in INLINE:
            self.block()
        elif tag == "br":
            self.lines[-1].text.append(" ")
        self.lines[-1].tags += 1

    def close_unclosed(self, tag: str) -> None:
        """End the nearest open element of this kind, unless another container stands between."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] not in INLINE and self.open[at][0] not in UNCLOSED:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in UNCLOSED:
            self.close_unclosed(tag)
        elif tag not in VOID:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    break
                if tag in INLINE and self.open[at][0] not in INLINE:
                    break  # a stray end tag closes nothing outside its block
        self.lines[-1].tags += 1
        if tag not in INLINE:
            self.block()

    def handle_data(self, data: str) -> None:
        line = self.lines[-1]
        if self.open[-1][1] <= line.apart:  # else an inline element that stands apart, within a line that doesn't
            line.text.append(data)
            line.linked += len(data) if self.open[-1][0] == "a" else 0


def hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display:\s*none", value or "")
               for name, value in attrs)


def set_apart_by_name(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name in ("class", "id", "role"):
            for word in (value or "").lower().split():
                first, *others = [part for part in re.split(r"[^a-z]+", word) if part] or [""]
                if first not in ("has", "with", "no") and ((others or [first])[-1] in NAMES or first in NAMES and PARTS.issuperset(others)):
                    return True
    return False


def sums_of_elements(page: Lines, own: np.ndarray) -> list[int]:
    """For each element, the sum of its own value and those of all elements within."""
    sums = own.tolist()
    for i in range(len(sums) - 1, 0, -1):  # parents have smaller numbers
        sums[page.elements[i][1]] += sums[i]
    return sums


def end_of(page: Lines, block: int) -> int:
    """The number after the last element within ``block``."""
    return next((i for i in range(block + 1, len(page.elements)) if page.elements[i][1] < block), len(page.elements))


def misnamed(page: Lines, lines: list[tuple[str, Line]]) -> frozenset[int]:
    """Elements set apart by their markup that hold the page's heading or article and nearly all of its text, as a form around a whole page does."""
    n = len(page.elements)
    at = np.array([x.element for _, x in lines], np.int64)
    text = np.array([0 if x.apart == HIDDEN else max(0, len(text) - x.linked) for text, x in lines])
    shown = sum(own for own, (_, x) in zip(text, lines) if not x.apart)
    held = sums_of_elements(page, np.bincount(at, text, n).astype(np.int64))
    titles = sums_of_elements(page, np.array([tag in HEADINGS or tag in MAIN for tag, _ in page.elements], np.int64))
    return frozenset(i for i in page.marked if titles[i] and page.elements[i][0] not in ("header", "footer", "nav") and held[i] > 10 * shown
                     and 2 * held[i] > held[0])


def around(page: Lines, lines: list[tuple[str, Line]], content: np.ndarray) -> int:
    """The smallest block around all content lines, and around more than one line if the page has more."""
    own = np.array([x.element for _, x in lines])
    held = sums_of_elements(page, np.bincount(own[[not x.apart for _, x in lines]], minlength=len(page.elements)))
    block, other = int(own[content].min()), int(own[content].max())
    while block != other:
        block, other = min(block, other), page.elements[max(block, other)][1]
    while block and (page.elements[block][0] not in ENCLOSING or held[block] < 2):
        block = page.elements[block][1]
    return block


def enclosed(page: Lines, lines: list[tuple[str, Line]], content: np.ndarray, block: int) -> list[str]:
    """The texts of the block around the content lines."""
    own = np.array([x.element for _, x in lines])
    inside = np.array([not x.apart for _, x in lines]) & (own >= block) & (own < end_of(page, block))
    if page.elements[block][0] in PAGE:  # encloses the menus too: rows of links before and after the content
        links = np.array([x.linked > 0 and x.linked >= len(text) for text, x in lines])
        beside = np.append(False, links[:-1]) | np.append(links[1:], False)
        at = np.arange(len(lines))
        inside &= ~(links & beside) | (at >= content[0]) & (at <= content[-1])
    return [lines[i][0] for i in np.flatnonzero(inside)]


def read(html: str, kept: frozenset[int] = frozenset()) -> tuple[Lines, list[tuple[str, Line]]]:
    """The page, and its lines that have text."""
    page = Lines(kept)
    for start in range(0, len(html), CHUNK):
        page.feed(html[start:start + CHUNK])
    page.close()
    return page, [(text, x) for x in page.lines if (text := " ".join("".join(x.text).split()))]


def content_lines(lines: list[tuple[str, Line]]) -> np.ndarray:
    """The numbers of the lines whose smoothed ratio of text to tags is above the threshold."""
    ratios = np.array([0 if x.apart else max(0, len(text) - x.linked) / max(1, x.tags) for text, x in lines])  # a link's text isn't content
    reach = np.arange(-int(3 * SMOOTHING), int(3 * SMOOTHING) + 1)
    bell = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    smooth = np.convolve(ratios, bell / bell.sum())[len(reach) // 2:][:len(ratios)]
    content = np.flatnonzero((smooth >= min(smooth.std(), smooth.max())) & (ratios > 0))
    return content if len(content) else np.flatnonzero([not x.apart for _, x in lines])  # links only


def main_text(html: str) -> str:
    """The article's blocks, white space within each reduced to single spaces, joined by empty lines; empty if there is none."""
    page, lines = read(html)
    kept = misnamed(page, lines) if page.marked and lines else frozenset()
    if kept:
        page, lines = read(html, kept)
    if all(x.apart for _, x in lines):
        return ""
    content = content_lines(lines)
    articles = {lines[i][1].main for i in content} - {None}
    if articles:
        return "\n\n".join(text for text, x in lines if not x.apart and x.main in articles)
    block = around(page, lines, content)
    if page.elements[block][0] not in PAGE:  # the head of the block itself, not that of the site
        heads = frozenset(i for i in page.marked if page.elements[i] == ("header", block))
        if heads:
            page, lines = read(html, kept | heads)
            content = content_lines(lines)
    return "\n\n".join(enclosed(page, lines, content, block))


def extract_main_text(html: Column) -> Column:
    """The main text of each whole page; empty for NULL, for an empty page and for one without text."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return extract(html)
