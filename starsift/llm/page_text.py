"""The main text of web pages, found by where text is dense and tags are rare.

The standard library's parser streams a page's tags and texts.  Block tags cut the page into lines; text in elements that
never hold an article (menus, forms, adverts, comments) is left out at once.  Each line has a ratio of characters to
tags.  The ratios are smoothed with a Gaussian, so that a lone long line weighs less than a run of them, and a
threshold of one standard deviation parts the lines into content and the rest.  The main text is all of the element
that holds the content lines, short lines included.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.tables import read

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a line.
BLOCK = set("""address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td
    tfoot th thead title tr ul""".split())
# Elements that never hold the article's text.
ASIDE = set("""aside audio button canvas datalist dialog embed footer form head iframe math menu nav noscript object script select style
    svg template textarea title video""".split())
# Words in an element's class, id or role that tell the same.
ASIDE_WORDS = set("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices
    pagination popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split())
# Layout classes such as "has-sidebar" name what lies beside the text.
LAYOUT_WORDS = {"has", "no", "with", "without"}
# A new one ends an open one of the same kind; any block ends a paragraph.
CLOSES_ITS_KIND = {"dd": ("dd", "dt"), "dt": ("dd", "dt"), "li": ("li",), "option": ("option",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
# Elements that hold several blocks.
SECTION = set("article body center details div main section td".split())
ARTICLE = ("article", "main")
#: Gaussian weights of a line and its two neighbours on either side.
KERNEL = np.exp(-np.arange(-2, 3) ** 2 / 2) / np.exp(-np.arange(-2, 3) ** 2 / 2).sum()


@dataclass(slots=True)
class Element:
    tag: str = ""
    parent: int = 0
    #: Whether its text is left out.
    aside: bool = False
    #: The outermost article around it, or else the innermost element that may hold several blocks.
    section: int = 0
    in_article: bool = False


class PageLines(HTMLParser):
    """The ``elements`` of a page, in the order in which they open, and its ``lines``: section, text, and tags since the line before."""

    def __init__(self, by_name: bool = True):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.elements = [Element()]
        self.open, self.open_tags = [0], Counter()
        self.lines: list[tuple[int, str, int]] = []
        self.texts, self.tags, self.section = [], 0, 0

    def end_line(self) -> None:
        if self.texts and (text := " ".join("".join(self.texts).split())):
            self.lines.append((self.section, text, self.tags))
            self.tags = 0
        self.texts = []

    def is_aside(self, tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
        if tag in ASIDE:
            return True
        if tag == "header":
            return not in_article  # an article's own header holds its title
        if not attrs or not self.by_name or tag in ("html", "body", "main"):
            return False
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
        return bool(words & ASIDE_WORDS) and not words & LAYOUT_WORDS

    def close_open(self, tags: tuple[str, ...], within: set[str] = BLOCK) -> None:
        """End the innermost open element of ``tags``, and what it holds, unless one of ``within`` lies between."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[at]].tag
            if tag in tags:
                self.open_tags.subtract(self.elements[n].tag for n in self.open[at:])
                del self.open[at:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag, attrs) -> None:
        self.tags += 1
        if tag in BLOCK:
            self.end_line()
            if tag != "br":
                self.close_open(("p",))
            if tag in CLOSES_ITS_KIND:
                self.close_open(CLOSES_ITS_KIND[tag])
        if tag in VOID:
            return
        outer, n = self.elements[self.open[-1]], len(self.elements)
        section = n if tag in SECTION and not outer.in_article else outer.section
        self.elements.append(Element(tag, self.open[-1], outer.aside or self.is_aside(tag, attrs, outer.in_article), section,
                                     outer.in_article or tag in ARTICLE))
        self.open.append(n)
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs) -> None:
        self.handle_starttag(tag, attrs)  # as in browsers, "<div/>" opens an element

    def handle_endtag(self, tag) -> None:
        self.tags += 1
        if tag in BLOCK:
            self.end_line()
        self.close_open((tag,), set())

    def handle_data(self, data) -> None:
        innermost = self.elements[self.open[-1]]
        if not innermost.aside:
            if not self.texts:
                self.section = innermost.section
            self.texts.append(data)

    def parse_marked_section(self, i, report=1):
        end = self.rawdata.find(">", i)  # browsers take an odd section for a comment up to the next ">"
        return end + 1 if end >= 0 else -1


def parse(html: str, by_name: bool = True) -> PageLines:
    """Read a page; a comment or tag that the end of the page cuts off is markup, not text."""
    if html.rfind("<!--") > html.rfind("-->"):
        html += "-->"
    rest = html.rfind(">") + 1
    if cut := re.search(r"<[!/?a-zA-Z]", html[rest:]):
        html = html[:rest + cut.start()]
    page = PageLines(by_name)
    page.feed(html)
    page.close()
    page.end_line()
    return page


def dense_lines(lines: list[tuple[int, str, int]]) -> np.ndarray:
    """Numbers of the content lines: those whose ratio of characters to tags reaches one standard deviation, as does its smoothed form."""
    ratio = np.array([len(text) / max(1, tags) for _, text, tags in lines])
    smooth = np.convolve(ratio, KERNEL)[2:-2]
    dense = np.flatnonzero((smooth >= smooth.std()) & (ratio >= smooth.std()))
    return dense if len(dense) else np.array([ratio.argmax()])


def innermost_around(sections: set[int], elements: list[Element]) -> int:
    """The innermost element that holds all ``sections``.  An element's number is above its parent's, so the largest climbs first."""
    heap = [-n for n in sections]
    heapq.heapify(heap)
    while True:
        n = -heapq.heappop(heap)
        while heap and heap[0] == -n:
            heapq.heappop(heap)
        if not heap:
            return n
        heapq.heappush(heap, -elements[n].parent)


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, joined by a space; empty if it has none."""
    page = parse(html or "")
    if not page.lines:
        page = parse(html or "", by_name=False)  # a class that names a side element was put around the whole page
    if not page.lines:
        return ""
    home = innermost_around({page.lines[n][0] for n in dense_lines(page.lines)}, page.elements)
    inside = [False] * len(page.elements)
    for n, element in enumerate(page.elements):
        inside[n] = n == home or inside[element.parent]
    return " ".join(text for section, text, _ in page.lines if inside[section])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main ``text`` of every row of ``pages`` (page_id, url, html; other columns are ignored).

    A null or empty page has an empty text.  Repeated rows are returned as often as they occur.  An empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")) \
        .mapInArrow(extract, "page_id long, url string, text string")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages, with its length."""
    return extract_main_text(read(spark, folder, "pages", "page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
