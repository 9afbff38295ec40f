"""Main text of web pages, by structure and by differences between neighbouring pages.

Each page is read into lines, one per block element.  Lines in menus, headers,
footers, sidebars, notices, adverts, forms, comments and scripts are dropped by
their markup.  Where a page marks its article, the article's lines are the text.
Elsewhere pages are sorted by host and path, each is aligned with the neighbour
whose URL it shares most of, and the lines of the longest common subsequence are
the site's furniture and go.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.arrow import slices

#: Elements that never hold main text.
FURNITURE_TAGS = frozenset(
    "head nav footer aside form script style noscript template button select textarea iframe svg dialog menu".split()
)
#: Words in a class, id or role that mark an element as furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice popup "
    "promo related reply replies share sidebar social sponsored subscribe widget".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
#: Elements that start and end a line; all others are part of one.
BLOCK_TAGS = FURNITURE_TAGS | ARTICLE_TAGS | frozenset(
    "address blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html li ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose class, id or role doesn't make them furniture.
NEVER_NAMED = ARTICLE_TAGS | frozenset("html body h1 h2 h3 h4 h5 h6".split())
_NAME = re.compile(r"[a-z]+")


class _Element(NamedTuple):
    """An open element: whether it lies in furniture by tag or by name, and in an article."""

    tag: str
    by_tag: bool
    by_name: bool
    in_article: bool


_OUTSIDE = _Element("", False, False, False)


@dataclass
class PageLines(HTMLParser):
    """The lines of a page: those of its article, and those outside article and furniture."""

    article: list[str] = field(default_factory=list)
    other: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open: list[_Element] = []
        self._count: Counter[str] = Counter()
        self._text: list[str] = []

    @classmethod
    def of(cls, html: str) -> PageLines:
        page = cls()
        page.feed(html)
        page.close()
        page._end_line()
        return page

    def _end_line(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text = []
        here = self._open[-1] if self._open else _OUTSIDE
        if line and not here.by_tag and not here.by_name:
            (self.article if here.in_article else self.other).append(line)

    def _close(self, places: int) -> None:
        for element in self._open[places:]:
            self._count[element.tag] -= 1
        del self._open[places:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        names = {n for k, v in attrs if k in ("class", "id", "role") for n in _NAME.findall((v or "").lower())}
        named = tag not in NEVER_NAMED and bool(names & FURNITURE_NAMES)
        if tag not in BLOCK_TAGS and not named:
            return
        self._end_line()
        if tag in ("p", "li", "td", "tr") and self._open and self._open[-1].tag == tag:
            self._close(-1)
        if tag in VOID_TAGS:
            return
        around = self._open[-1] if self._open and tag != "body" else _OUTSIDE
        in_article = around.in_article or tag in ARTICLE_TAGS
        by_tag = around.by_tag or tag in FURNITURE_TAGS or tag == "header" and not in_article
        # What wraps the first article is no furniture, whatever its name.
        wrapped = tag in ARTICLE_TAGS and not self._count["first article"]
        self._count["first article"] += wrapped
        self._open.append(_Element(tag, by_tag, named or around.by_name and not wrapped, in_article))
        self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or self._count[tag]:
            self._end_line()
        if self._count[tag]:
            self._close(next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i].tag == tag))

    def handle_data(self, data: str) -> None:
        self._text.append(data)


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of one longest common subsequence with ``b``, by bit-parallel rows."""
    where: dict[str, int] = {}
    for i, line in enumerate(a):
        where[line] = where.get(line, 0) | 1 << i
    full = (1 << len(a)) - 1
    row, rows = full, []
    for line in b:
        hit = row & where.get(line, 0)
        row = ((row + hit) | (row - hit)) & full
        rows.append(row)
    found: set[int] = set()
    i, j = len(a), len(b)
    while i and j:
        if rows[j - 1] >> (i - 1) & 1:
            i -= 1
        else:
            j -= 1
            if not j or rows[j - 1] >> (i - 1) & 1:
                i -= 1
                found.add(i)
    return found


def main_text(page: PageLines, neighbour: PageLines | None) -> str:
    """The page's article, or what sets the page apart from its neighbour.

    Pages that share all their lines are copies, not furniture, and keep them.
    """
    if page.article:
        return "\n".join(page.article)
    lines = page.other
    if neighbour is not None:
        shared = shared_lines(lines, neighbour.other)
        lines = [x for i, x in enumerate(lines) if i not in shared] or lines
    return "\n".join(lines)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` for every row of ``pages``.

    Lines are separated by one line feed and white space inside a line is one
    space.  A null or empty html has an empty text; a page without a neighbour of
    its host keeps all lines that its markup doesn't rule out; repeated rows are
    copies of each other; other columns are ignored.
    """
    address = F.lower(F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z]+://|[?#].*$", ""))
    ordered = (
        pages.select("page_id", "url", "html", address.alias("address"))
        .repartitionByRange(F.col("address"), F.xxhash64("page_id"))
        .sortWithinPartitions("address", F.xxhash64("page_id"))
    )

    def closeness(a: str, b: str) -> int:
        """Characters of the path that two addresses share; below 0 on different hosts."""
        if a.split("/", 1)[0] != b.split("/", 1)[0]:
            return -1
        return len(commonprefix([a, b]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: tuple | None = None
        now: tuple | None = None

        def row(after: tuple | None) -> tuple:
            near = [x for x in (before, after) if x and closeness(x[2], now[2]) >= 0]
            nearest = max(near, key=lambda x: closeness(x[2], now[2]), default=None)
            return now[0], now[1], main_text(now[3], nearest and nearest[3])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            kinds = (pa.int64(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], ["page_id", "url", "text"]
            )

        for batch in batches:
            for part in slices(batch):
                rows = []
                for page_id, url, html, where in zip(*(part.column(i).to_pylist() for i in range(4)), strict=True):
                    after = (page_id, url, where, PageLines.of(html or ""))
                    if now:
                        rows.append(row(after))
                    before, now = now, after
                yield batch_of(rows)
        if now:
            yield batch_of([row(None)])

    return ordered.mapInArrow(run, "page_id long, url string, text string")
