"""Text lines that several pages of a site share: what comparing pages takes for the site's template.

Each page is read once, in the task that holds it, and gives its distinct lines.  Counting runs on
partial sums, so a line on every page of a large site is a few rows by the time it is shuffled.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.batches import sliced
from civitas.operators.joins import small_side

# Elements that do not end a line, and those whose content is no text.
PHRASES = frozenset("a abbr b cite code em font i img mark q s small span strong sub sup time u".split())
UNSEEN = frozenset("script style noscript template".split())
# Elements that may stand in a page's head; anything else begins its body.
HEAD = frozenset("html head base basefont bgsound link meta title noframes".split()) | UNSEEN
VOID = frozenset("area base basefont bgsound br col embed frame hr input keygen link meta param source track wbr".split())
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?]")


class BodyLines(HTMLParser):
    """The lines of a page's body.

    End tags without a start tag are ignored, as browsers do, except ``</p>`` and ``</br>``, which
    stand for an empty element.  A tag that the page's end cuts off is no text.
    """

    CDATA_CONTENT_ELEMENTS = ("script", "style", "xmp", "iframe", "noembed", "noframes")

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.in_head = True
        self.unseen: list[str] = []  # open elements without text
        self.open: list[str] = []
        self.words: list[str] = []
        self.lines: list[str] = []

    def _end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.lines.append(text)
        self.words.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            if tag == self.unseen[-1] == "template":
                self.unseen.append(tag)
            return
        self.in_head = self.in_head and tag in HEAD
        if tag in PHRASES or tag in ("html", "head", "body"):
            return
        self._end_line()
        if tag in UNSEEN or (self.in_head and tag in ("title", "noframes")):
            self.unseen.append(tag)
        elif tag not in VOID:
            self.open.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.pop()
        elif tag in self.open:
            self._end_line()
            while self.open.pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.in_head = self.in_head and not data.strip()
            self.words.append(data)

    def read(self, html: str) -> list[str]:
        self.feed(html)
        if UNFINISHED_TAG.match(self.rawdata):
            self.rawdata = ""
        self.close()
        self._end_line()
        return self.lines


def _lines(frame: pd.DataFrame) -> pd.DataFrame:
    return frame.drop(columns="html").assign(lines=[list(dict.fromkeys(BodyLines().read(html or ""))) for html in frame["html"]])


def template_lines(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(site, line, n_pages, site_pages, share) for every line on two or more pages of a site.

    A site is a URL's host in lower case, without port; rows whose URL is null or names none are left
    out.  Rows whose URLs differ only behind ``#`` are one page with the lines of all.
    ``site_pages`` counts all pages of the site, those without text too.  Null and empty texts have
    no lines; other columns are ignored; an empty table gives no rows.
    """
    authority = F.regexp_extract(url_col, r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#\\]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), ":[0-9]*$", "")
    rows = pages.select(F.lower(host).alias("site"), F.substring_index(url_col, "#", 1).alias("page"), F.col(html_col).alias("html")).where("site != ''")
    read = rows.mapInPandas(sliced(_lines, "html"), "site string, page string, lines array<string>")
    shared = read.select("site", "page", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count_distinct("page").alias("n_pages")).where("n_pages > 1")
    sites = rows.groupBy("site").agg(F.count_distinct("page").alias("site_pages"))
    return shared.join(small_side(sites), "site").select("site", "line", "n_pages", "site_pages", (F.col("n_pages") / F.col("site_pages")).alias("share"))
