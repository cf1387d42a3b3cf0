"""Main text of web pages, found by comparing each page with its nearest neighbour.

A page is read into lines, one per block of text.  Pages of a host are then ordered by URL path,
and each is paired with the neighbour whose path shares the longest beginning with its own.  The
lines of the two are aligned by their longest common subsequence: what both have is the site's
template and is deleted, what only one has is its content.

Markup then corrects the edges of what was found.  Menus, adverts, forms and the like never count
as text.  A marked article that holds a line of the page's own is kept whole, because two articles
may well share a passage; one that holds none is part of the template, like a notice that a site
puts on every page.  Lines outside the articles of a page that marks some are no text.

Pages are range-partitioned by host and path, so a host of any size is spread over many tasks
that each read their pages in order and hold two of them at a time.  Lines travel as hashes.  The
pages next to a partition's ends are passed to it, so the result does not depend on how pages are
dealt.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from civitas.llm.batches import sliced
from civitas.session import materialize, saved_copy

# Elements whose whole content is no text, and those that hold a page's furniture.
SILENT = frozenset("script style noscript template head title svg annotation annotation-xml iframe object canvas audio video select textarea button datalist".split())
FURNITURE = frozenset("nav footer aside form menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "annotation annotation-xml math menclose mfenced mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
# An opening tag of these ends an open element of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Whole class names, ids and roles that mark furniture; "_" counts as "-".
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle sponsor sponsored promo promotion banner "
    "menu main-menu nav-menu nav navbar nav-bar nav-links navigation main-nav main-navigation site-nav site-navigation post-navigation "
    "breadcrumb breadcrumbs sidebar side-bar complementary widget widget-area footer site-footer page-footer main-footer contentinfo masthead site-header "
    "cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice consent gdpr notice notification alert popup modal dialog overlay "
    "newsletter newsletter-signup subscribe subscription signup login search search-form searchform "
    "share sharing share-buttons sharedaddy social social-links social-media social-share related related-posts related-articles recommended "
    "pagination pager toolbar comment comments comment-body comment-form comment-list commentlist comments-area disqus disqus-thread respond reply replies".split()
)

# Ids of reader comments.  Other ids inside an article come from its headings: they name the topic.
COMMENT_IDS = frozenset("comment comments comment-form comment-list commentlist comments-area disqus disqus-thread respond reply replies".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Lines of one page times lines of the other that are aligned in one go.
COMPARED_BITS = 1 << 26
# Lines decided on in one go.
DECIDED_LINES = 1_000_000
# What a page's neighbours need to know of it.
PAGE = ("host", "path", "lines")


class Furniture:
    """An open element that is left out, unless it turns out to wrap the page's text."""

    __slots__ = ("outer", "certain", "shown")

    def __init__(self, outer: Furniture | None, certain: bool):
        self.outer, self.certain = outer, certain
        self.shown = 0  # 0 never, 1 if the page has no other article, 2 always

    def holds_article(self, named: bool) -> None:
        """Take note of an article inside; ``named`` tells that its own name marks furniture."""
        at: Furniture | None = self
        while at:
            at.shown = max(at.shown, 1 if at.certain or named else 2)
            at = at.outer

    def visible(self) -> int:
        least, at = self.shown, self.outer
        while at and least:
            least, at = min(least, at.shown), at.outer
        return least


class PageLines(HTMLParser):
    """The text blocks of a page as ``(text, article)``, without furniture.

    Articles are numbered from 1, an article inside another belongs to it, and 0 is outside of all.

    A form or an element with a furniture name that holds an ``<article>`` or ``<main>`` is a
    wrapper and stays.  Asides and the like, and furniture inside an article, may hold articles
    of their own, such as teasers and comments; these count only where the page has no other.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, Furniture | None, int]] = []  # tag, silent, furniture, article
        self.articles = 0
        self.words: dict[Furniture | None, list[str]] = {}  # of the open block; inline furniture keeps its own
        self.lines: list[tuple[str, int, Furniture | None]] = []

    def _end_block(self) -> None:
        for furniture, words in self.words.items():
            text = " ".join("".join(words).split())
            if text:
                self.lines.append((text, self.open[-1][3] if self.open else 0, furniture))
        self.words.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE:
            self._end_block()
            ended = SIBLINGS.get(tag, set()) | {"p"}
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ended:
                    del self.open[i:]
                    break
                if self.open[i][0] not in INLINE:
                    break
        if tag in VOID:
            return
        _, silent, furniture, article = self.open[-1] if self.open else ("", False, None, 0)
        silent = silent or tag in SILENT
        if not silent:
            given = {k: v or "" for k, v in attrs}
            names = " ".join(given.get(k, "") for k in ("class", "role")).lower().replace("_", "-").split()
            own_id = given.get("id", "").lower().replace("_", "-")
            if tag not in HEADINGS and (own_id in COMMENT_IDS or not article):
                names.append(own_id)
            named = not FURNITURE_NAMES.isdisjoint(names)
            marks = tag in ("article", "main")
            if marks and furniture:
                furniture.holds_article(named)
            certain = (tag in FURNITURE and tag != "form") or (not article and tag == "header") or "hidden" in given or given.get("aria-hidden") == "true"
            # A form right in the body may be the whole page.
            form = tag == "form" and any(x[0] not in ("html", "body") for x in self.open)
            if certain or form or (not article and not marks and "header" in names) or (named and tag not in ("html", "body", "article", "main")):
                furniture = Furniture(furniture, certain or article)
            if marks and not article:
                self.articles += 1
                article = self.articles
        self.open.append((tag, silent, furniture, article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break  # a stray inline end tag closes no block

    def handle_data(self, data: str) -> None:
        _, silent, furniture, _ = self.open[-1] if self.open else ("", False, None, 0)
        if not silent:
            self.words.setdefault(furniture, []).append(data)

    def read(self, html: str) -> list[tuple[str, int]]:
        self.feed(html)
        self.close()
        self._end_block()
        found = [(text, article, furniture.visible() if furniture else 2) for text, article, furniture in self.lines]
        least = 2 if any(article and visible == 2 for _, article, visible in found) else 1
        return [(text, article) for text, article, visible in found if visible >= least]


def _rows(a: list[str], b: list[str]) -> Iterator[int]:
    """After each line of ``a``, a number whose bit ``j`` is 0 where ``b[j]`` makes the longest common subsequence grow."""
    places = _bits(b)
    row = full = (1 << len(b)) - 1
    for line in a:
        same = row & places.get(line, 0)
        row = ((row + same) | (row - same)) & full
        yield row


def _bits(lines: list[str]) -> dict[str, int]:
    """For each distinct line a number with the bits of its positions."""
    places: defaultdict[str, list[int]] = defaultdict(list)
    for i, line in enumerate(lines):
        places[line].append(i)
    found = {}
    for line, at in places.items():
        bits = bytearray(at[-1] // 8 + 1)
        for i in at:
            bits[i >> 3] |= 1 << (i & 7)
        found[line] = int.from_bytes(bits, "little")
    return found


def _growth(a: list[str], b: list[str]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with each beginning of ``b``."""
    *_, row = _rows(a, b)
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), count=len(b), bitorder="little")
    return np.concatenate([[0], np.cumsum(bits == 0)])


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    Common ends and lines that only one side has are set aside first.  The rest is compared a line
    of ``a`` at a time with all of ``b`` at once, as bits of one number.  Long pages are halved
    where the two halves share most, so memory stays bounded.
    """
    found: set[int] = set()
    parts = [(list(enumerate(a)), b)]
    while parts:
        numbered, b = parts.pop()
        first, end = 0, min(len(numbered), len(b))
        while first < end and numbered[first][1] == b[first]:
            first += 1
        last = 0
        while last < end - first and numbered[-1 - last][1] == b[-1 - last]:
            last += 1
        found.update(i for i, _ in (*numbered[:first], *numbered[len(numbered) - last :]))
        theirs = set(b[first : len(b) - last])
        numbered = [x for x in numbered[first : len(numbered) - last] if x[1] in theirs]
        ours = {line for _, line in numbered}
        b = [line for line in b[first : len(b) - last] if line in ours]
        if not numbered:
            continue
        lines = [line for _, line in numbered]
        if len(lines) > 1 and len(lines) * len(b) > COMPARED_BITS:
            half = len(lines) // 2
            cut = int(np.argmax(_growth(lines[:half], b) + _growth(lines[:half - 1 : -1], b[::-1])[::-1]))
            parts += [(numbered[:half], b[:cut]), (numbered[half:], b[cut:])]
            continue
        rows = [row.to_bytes(len(b) // 8 + 1, "little") for row in _rows(lines, b)]
        i, j = len(lines) - 1, len(b) - 1
        while i >= 0 and j >= 0:
            if rows[i][j >> 3] >> (j & 7) & 1:
                j -= 1
            elif i and not rows[i - 1][j >> 3] >> (j & 7) & 1:
                i -= 1
            else:
                found.add(numbered[i][0])
                i, j = i - 1, j - 1
    return found


def _parse(frame: pd.DataFrame) -> pd.DataFrame:
    pages = [PageLines().read(html or "") for html in frame["html"]]
    return frame.drop(columns="html").assign(blocks=[[text for text, _ in page] for page in pages], articles=[[article for _, article in page] for page in pages])


def _differ(a: Mapping, b: Mapping) -> bool:
    return a["host"] != b["host"] or list(a["lines"]) != list(b["lines"])


def _edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The outermost pages of a partition and, from each end, the first page that differs from them."""
    part = first = second = before_last = last = None
    for frame in frames:
        for part, *values in frame[["part", *PAGE]].itertuples(index=False, name=None):
            page = dict(zip(PAGE, values, strict=True))
            first = first or page
            if last and _differ(last, page):
                second, before_last = second or page, last
            last = page
    if first:
        yield pd.DataFrame({"part": [part], "first": [first], "second": [second], "before_last": [before_last], "last": [last]})


def _beyond(edges: list[Row], near: str, far: str, before_far: str) -> dict[int, Row | None]:
    """For each partition, in the order of ``edges``, the closest earlier page that differs from its ``near`` one."""
    found: dict[int, Row | None] = {}
    last = other = None
    for edge in edges:
        found[edge["part"]] = last if last and _differ(last, edge[near]) else other
        last, other = edge[far], edge[before_far] or found[edge["part"]]
    return found


def _content(articles: list[int], template: set[int]) -> list[bool]:
    """Which lines of a page are its text, given those that it shares with its neighbour.

    A page whose articles all lie in the neighbour's text, as a shorter version does, keeps them.
    """
    own = {article for i, article in enumerate(articles) if i not in template}
    if not any(articles):
        return [i not in template for i in range(len(articles))]
    return [article > 0 and (article in own or own <= {0}) for article in articles]


def _difference(before: dict[int, Row | None], after: dict[int, Row | None]) -> Callable:
    """Decisions on pages, which come ordered; pages with equal lines are one run.

    ``before`` and ``after`` hold the neighbours of each partition's first and last run.  Pages that
    keep all lines, or all of their articles, are left out.
    """

    def decide(run: list[tuple], lines: list[int], host: str, around: list[Mapping | None]) -> Iterator[tuple[int, list[bool]]]:
        near = [x for x in around if x and x["host"] == host]
        templates: dict[int, set[int]] = {}
        for row, path, articles in run:
            best = max(range(len(near)), key=lambda i: len(commonprefix([near[i]["path"], path])), default=-1)
            if best not in templates:
                templates[best] = shared_lines(lines, np.asarray(near[best]["lines"], np.int64).tolist()) if near else set()
            kept = _content(articles, templates[best])
            if kept != _content(articles, set()):
                yield row, kept

    def decisions(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list[bool]]]:
        part = earlier = last = None
        run: list[tuple] = []
        for frame in frames:
            for part, row, articles, *values in frame[["part", "row", "articles", *PAGE]].itertuples(index=False, name=None):
                page = dict(zip(PAGE, values, strict=True))
                if last is None:
                    earlier = before[part]
                elif _differ(last, page):
                    yield from decide(run, last["lines"].tolist(), last["host"], [earlier, page])
                    earlier, run = last, []
                run.append((row, page["path"], articles.tolist()))
                last = page
        if run:
            yield from decide(run, last["lines"].tolist(), last["host"], [earlier, after[part]])

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size = [], 0
        for row, kept in decisions(frames):
            out.append((row, kept))
            size += len(kept)
            if size > DECIDED_LINES:
                yield pd.DataFrame(out, columns=["row", "kept"])
                out, size = [], 0
        yield pd.DataFrame(out, columns=["row", "kept"])

    return work


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text)`` with the main text of every page, its blocks joined by line breaks.

    Character references are decoded and white space inside a block is one space.  A page without
    text, an empty or a null one gives an empty text.  Pages without a URL are neighbours of each
    other.  The only page of a host has no template to compare and keeps all its lines, or all of
    its articles.  Repeated rows get the same text; other columns are ignored; an empty table gives
    no rows.
    """
    kind = pages.schema[id_col].dataType.simpleString()
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_replace(url, r"^[a-zA-Z][\w+.-]*://[^/?#]*", "").alias("path"),
        F.col(html_col).alias("html"),
    )
    parsed = rows.mapInPandas(sliced(_parse, "html"), f"id {kind}, url string, host string, path string, blocks array<string>, articles array<int>")
    parsed = saved_copy(parsed.withColumn("row", F.monotonically_increasing_id()), "page_texts", "parsed")

    # The ordered pages are saved as they are dealt, so that both passes see the same partitions.
    order = ["host", "path", "id"]
    lines = F.transform("blocks", lambda block: F.xxhash64(block)).alias("lines")
    ordered = parsed.select("id", "row", "host", "path", lines, "articles").repartitionByRange(*order)
    ordered = materialize(ordered.sortWithinPartitions(*order, "lines").withColumn("part", F.spark_partition_id()))
    page = "struct<host: string, path: string, lines: array<bigint>>"
    edges = ordered.mapInPandas(_edges, f"part int, first {page}, second {page}, before_last {page}, last {page}").collect()
    edges.sort(key=lambda e: e["part"])
    before, after = _beyond(edges, "first", "last", "before_last"), _beyond(edges[::-1], "last", "first", "second")
    decided = saved_copy(ordered.mapInPandas(_difference(before, after), "row bigint, kept array<boolean>"), "page_texts", "decided")

    marked = F.exists("articles", lambda article: article > 0)
    kept = F.coalesce("kept", F.transform("articles", lambda article: ~F.col("marked") | (article > 0)))
    found = parsed.withColumn("marked", marked).join(decided, "row", "left").withColumn("kept", kept)
    text = F.array_join(F.filter("blocks", lambda _, i: F.get("kept", i)), "\n")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text"))
