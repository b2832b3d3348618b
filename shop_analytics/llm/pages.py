"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's tags and text. Text is gathered
in blocks, each with its number of characters outside links per tag. The ratios are smoothed
along the page, split into a low and a high cluster, and the high stretches are
content; that is how menus and other lists of links are told from it. A stretch
inside an article or main element is widened to the outermost one around it, so
that short paragraphs, outer headings and articles beside it stay. Elements and
their names only mark what may read like an article and isn't part of it, such as
adverts, notices and readers' comments.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shop_analytics.llm.batches import slices

#: Standard deviation of the smoothing, in blocks.
SMOOTHING = 1.0

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section summary table tr ul".split()
)
#: Elements that aren't part of an article, whatever their text is like.
OUTSIDE = frozenset(
    "aside button dialog footer form head iframe noscript object script select style svg template textarea title".split()
)
#: Elements that only count as outside within an article; elsewhere their ratio decides.
MENUS = frozenset("menu nav".split())
#: Words of class, id and role names that mark outside parts, if all others of the name are neutral.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disclaimer footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
NEUTRAL_NAMES = frozenset(
    "area article bar block body bottom box buttons container content form group header inner item items left link links list "
    "main outer page panel post posts reader readers right row section site slot text top user users wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(("article", "main"))
_NAME_PART = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_TAG_START = re.compile(r"<[A-Za-z/!?]")


def _marks_outside(name: str) -> bool:
    words = {w.lower() for w in _NAME_PART.findall(name)}
    return not words.isdisjoint(OUTSIDE_NAMES) and words <= OUTSIDE_NAMES | NEUTRAL_NAMES


def _is_outside(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in OUTSIDE or tag == "header" and not in_article or tag in MENUS and in_article:
        return True
    if tag in ("html", "body", "main") or tag == "article" and not in_article:
        return False
    if any(k == "hidden" for k, _ in attrs):
        return True
    names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()]
    return any(map(_marks_outside, names))


class _Page(HTMLParser):
    """Gathers blocks: text, its ratio, number of the outermost article around it or 0, and whether it is a heading."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, outside, article
        self.open_tags: Counter[str] = Counter()
        self.outside, self.article, self.articles = False, 0, 0
        self.text: list[str] = []
        self.tags = self.unlinked = 0  # unlinked: characters of text outside links
        self.blocks: list[tuple[str, float, int, bool]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            heading = any(tag in HEADINGS for tag, _, _ in self.open[-3:])
            self.blocks.append((text, self.unlinked / max(1, self.tags), self.article, heading))
            self.tags = self.unlinked = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        self.tags += not self.outside
        if tag in VOID:
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()  # a paragraph ends where the next one starts
            self.open_tags["p"] -= 1
        self.open.append((tag, self.outside, self.article))
        self.open_tags[tag] += 1
        if not self.outside:
            self.outside = _is_outside(tag, attrs, self.article > 0)
            if tag in ARTICLES and not self.outside and not self.article:
                self.articles += 1
                self.article = self.articles

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        closed = None if self.open_tags[tag] else tag  # a tag that closes nothing is ignored
        while closed != tag:
            closed, self.outside, self.article = self.open.pop()
            self.open_tags[closed] -= 1

    def handle_data(self, data: str) -> None:
        if not self.outside:
            self.text.append(data)
            if not self.open_tags["a"]:
                self.unlinked += len(data.strip())


def content_blocks(ratios: np.ndarray, smoothing: float = SMOOTHING) -> np.ndarray:
    """Which blocks of high ratio lie in stretches of high ratio: smoothed, then split by two means."""
    reach = np.arange(-int(3 * smoothing), int(3 * smoothing) + 1)
    weights = np.exp(-(reach**2) / (2 * smoothing**2))
    padded = np.pad(ratios, len(reach) // 2, mode="edge")
    smooth = np.log1p(np.convolve(padded, weights / weights.sum(), mode="valid"))
    low, high = smooth.min(), smooth.max()
    if high - low < 2:  # one cluster: no stretch has even eight times another's ratio
        return ratios > 0
    for _ in range(20):
        upper = smooth > (low + high) / 2
        means = smooth[~upper].mean(), smooth[upper].mean()
        if means == (low, high):
            break
        low, high = means
    # Smoothing carries a stretch over to the blocks beside it, whose own ratio is low.
    dense = smooth > (low + high) / 2
    own = dense & (np.log1p(ratios) > (low + high) / 2)
    return own if own.any() else dense


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page, html = _Page(), html or ""
    unfinished = _TAG_START.search(html, html.rfind(">") + 1)  # no tag ends after the last bracket
    page.feed(html[: unfinished.start()] if unfinished else html)
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    texts, ratios, articles, headings = zip(*page.blocks, strict=True)
    chosen = content_blocks(np.array(ratios))
    if not chosen.any():  # nothing but links
        chosen = np.array(articles) > 0
    ends = [*(np.flatnonzero(np.diff(articles)) + 1), len(texts)]
    for start, end in zip([0, *ends], ends, strict=False):  # an article, or what lies between two
        dense = start + np.flatnonzero(chosen[start:end])
        if len(dense):
            first, last = (start, end - 1) if articles[start] else dense[[0, -1]]
            while first > 0 and headings[first - 1]:
                first -= 1
            chosen[first : last + 1] = True
    return "\n".join(t for t, c in zip(texts, chosen, strict=True) if c)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url and text.

    A null, empty or purely decorative page has an empty text. Character
    references are decoded, and white space inside a block becomes one space.
    Repeated rows give repeated results; other columns are ignored.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            kept = {name: batch.column(name) for name in ("page_id", "url")}
            yield pa.record_batch(kept | {"text": pa.array(texts, pa.string())})

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string")
