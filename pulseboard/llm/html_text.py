"""Main text of web pages by the maximum-scoring subsequence of words and tags.

Words of running text score positive, linked words and tags negative; how much
is estimated from pages that mark their article themselves.  One linear scan
finds the contiguous region with the highest sum, and the smallest element
around that region is the article.  What such an element still holds of menus,
adverts, forms or comments is left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.S | re.I,
)
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that hold no article text.
SIDE_ELEMENTS = frozenset("nav footer aside form button dialog menu".split())
#: Elements that mark an article.
ARTICLE_ELEMENTS = frozenset("article main".split())
#: Words in a class, id or role that tell such content.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies disclaimer footer"
    " form gdpr login menu modal nav navbar navigation newsletter notice notification popup promo promotion related replies search share"
    " sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag, or whose end tag pages often leave out.
UNNESTED = frozenset("area base br col embed hr img input link meta param source track wbr p li dt dd tr td th thead tbody option".split())
#: Elements whose end tag may be missing, with the tags beside or around them that end them; a paragraph ends at any block.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr", "tbody", "thead"}, "th": {"td", "th", "tr", "tbody", "thead"},
    "tr": {"tr", "tbody", "thead"}, "p": None,
}

#: Text of fewer words outside all marked elements is a site's name or the like, not an article.
SITE_NAME_WORDS = 10

#: Kinds of tokens.
WORD, LINKED, TAG = range(3)
DEFAULT_WEIGHTS = (1.0, -1.0, -2.0)


class Page:
    """A page as a list of text runs, with the elements around them."""

    def __init__(self, html: str):
        self._parse(html, frozenset())
        around = self._around_dropped_article()
        if around:
            self._parse(html, around)

    def _parse(self, html: str, plain: frozenset[int]) -> None:
        """Read the page; side marks of the elements ``plain`` do not count."""
        #: (text, kind, kept, ends a block before it)
        self.runs: list[tuple[str, int, bool]] = []
        #: Each element: first run, run after its last, name.
        self.elements: list[list] = []
        #: Runs of text that are left out, without links.
        self.dropped: list[int] = []
        open_: list[tuple[int, str, bool]] = []
        #: How many elements of each name are open, and how many have a side mark but no side name.
        self._names: Counter[str] = Counter()
        self._marked = 0
        #: Open elements of ENDED_BY with a side mark: name, number of elements open around them.
        self._loose: list[tuple[str, int]] = []
        at = 0
        for found in _MARKUP.finditer(html):
            self._text(html[at : found.start()], open_)
            at = found.end()
            name = (found["name"] or "").lower()
            if not name:
                continue
            self.runs.append(("" if name in INLINE else " ", TAG, True))
            if self._loose and name not in INLINE:
                ends = lambda other: other == name or ENDED_BY[other] is None or name in ENDED_BY[other]
                self._loose = [(other, depth) for other, depth in self._loose if depth < len(open_) or not ends(other)]
            if name in UNNESTED:
                if name in ENDED_BY and not found["end"] and any(word in SIDE_WORDS for word in _hints(found["attributes"])):
                    self._loose.append((name, len(open_)))
                continue
            if not found["end"]:
                if found["attributes"].endswith("/"):
                    continue
                side = len(self.elements) not in plain and self._is_side(name, found["attributes"], open_)
                open_.append((len(self.elements), name, side))
                self._names[name] += 1
                self._marked += side and name not in SIDE_ELEMENTS
                self.elements.append([len(self.runs), None, name])
            elif self._names[name]:
                while open_:
                    element, other, side = open_.pop()
                    self.elements[element][1] = len(self.runs)
                    self._names[other] -= 1
                    self._marked -= side and other not in SIDE_ELEMENTS
                    if other == name:
                        break
                self._loose = [(other, depth) for other, depth in self._loose if depth <= len(open_)]
        self._text(html[at:], open_)
        for element in self.elements:
            element[1] = len(self.runs) if element[1] is None else element[1]

    def _inside_side(self, open_: list[tuple[int, str, bool]]) -> bool:
        return bool(open_ and open_[-1][2]) or bool(self._loose and self._loose[-1][1] == len(open_))

    def _is_side(self, name: str, attributes: str, open_: list[tuple[int, str, bool]]) -> bool:
        hinted = any(word in SIDE_WORDS for word in _hints(attributes))
        if name in ARTICLE_ELEMENTS and not hinted:
            return self._marked > 0
        if self._inside_side(open_) or name in SIDE_ELEMENTS:
            return True
        if name == "header":
            return not any(self._names[other] for other in ARTICLE_ELEMENTS)
        return name not in ("html", "body") and hinted

    def _text(self, text: str, open_: list[tuple[int, str, bool]]) -> None:
        if text:
            side, linked = self._inside_side(open_), self._names["a"] > 0
            if side and not linked:
                self.dropped.append(len(self.runs))
            self.runs.append((unescape(text), LINKED if side or linked else WORD, not side))

    def _around_dropped_article(self) -> frozenset[int]:
        """Elements whose side mark cannot be meant for what they hold: the article, or all text but a site's name."""
        lost = [0] * (len(self.runs) + 1)
        for i in self.dropped:
            lost[i + 1] = len(self.runs[i][0].split())
        lost = list(accumulate(lost))
        if not lost[-1]:
            return frozenset()
        kept = sum(len(text.split()) for text, kind, _ in self.runs if kind == WORD)
        words = lambda e: lost[e[1]] - lost[e[0]]
        article = max((e for e in self.elements if e[2] in ARTICLE_ELEMENTS), key=words, default=None)
        if article and words(article) > kept:
            return frozenset(i for i, e in enumerate(self.elements) if e is not article and e[0] <= article[0] and e[1] >= article[1])
        if not article and kept < SITE_NAME_WORDS and lost[-1] > 9 * kept:
            return frozenset(i for i, e in enumerate(self.elements) if 2 * words(e) > lost[-1])
        return frozenset()

    def scores(self, weights: tuple[float, float, float]) -> list[float]:
        return [weights[TAG] if kind == TAG else weights[kind] * len(text.split()) for text, kind, _ in self.runs]

    def best_region(self, weights: tuple[float, float, float]) -> tuple[int, int]:
        """The contiguous runs with the highest sum of scores; (0, 0) if none is positive."""
        best, region, total, start = 0.0, (0, 0), 0.0, 0
        for i, score in enumerate(self.scores(weights)):
            if total <= 0:
                total, start = 0.0, i
            total += score
            if total > best:
                best, region = total, (start, i + 1)
        return region

    def main_text(self, weights: tuple[float, float, float]) -> str:
        start, end = self.best_region(weights)
        if start == end:
            return ""
        around = [e for e in self.elements if e[0] <= start and e[1] >= end and e[2] not in INLINE and e[2] not in ("html", "body")]
        marked = [e for e in around if e[2] in ARTICLE_ELEMENTS]
        if around:
            start, end, _ = min(marked or around, key=lambda e: e[1] - e[0])
        return " ".join("".join(text for text, _, kept in self.runs[start:end] if kept).split())


def _hints(attributes: str) -> list[str]:
    return [word for found in _HINT.findall(attributes) for word in re.split(r"[^a-z]+", "".join(found).lower())]


def fit_weights(pages: Iterable[str]) -> tuple[float, float, float]:
    """Log ratio of how common words, linked words and tags are inside and outside marked articles."""
    counts = [[1.0, 1.0, 1.0], [1.0, 1.0, 1.0]]
    for html in pages:
        page = Page(html or "")
        article = next((e for e in page.elements if e[2] in ARTICLE_ELEMENTS), None)
        if article:
            for i, (text, kind, _) in enumerate(page.runs):
                counts[article[0] <= i < article[1]][kind] += 1 if kind == TAG else len(text.split())
    if sum(counts[1]) == 3:
        return DEFAULT_WEIGHTS
    ratio = [math.log(counts[1][k] / sum(counts[1]) / (counts[0][k] / sum(counts[0]))) for k in range(3)]
    return max(ratio[WORD], 0.1), min(ratio[LINKED], -0.1), min(ratio[TAG], -0.1)


def main_texts(pages: DataFrame, labelled: DataFrame | None = None, max_labelled: int = 500) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url, text.

    Character references are decoded, white space becomes one space and blocks are joined by one.  A null or
    empty page, and one without running text, has an empty text.  ``labelled`` (html) are pages that mark
    their article by an element, of which ``max_labelled``, chosen by a hash, are read to fit the weights; without them fixed
    weights are used.  Repeated rows are kept; other columns are ignored.
    """
    weights = DEFAULT_WEIGHTS
    if labelled is not None:
        marked = labelled.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("html").orderBy(F.xxhash64("html"), "html").limit(max_labelled)
        weights = fit_weights(marked.toArrow()["html"].to_pylist())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html).main_text(weights) if html else "" for html in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string")
