"""Lines that pages of a site share: reading bodies, telling pages apart, and counts."""

from collections import defaultdict
from urllib.parse import urldefrag, urlsplit

import pytest

from civitas.llm import jobs
from civitas.llm.template_lines import BodyLines, template_lines


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<html><head><title>T</title><style>p{}</style></head><body><p>One <b>bold</b>\n word<p>Two<br>lines</body></html>", ["One bold word", "Two", "lines"]),
        ("<title>T</title>Text <!-- note -->goes on<script>var t='</p>';</script>here", ["Text goes on", "here"]),
        ("a</div>b<li>c</li>d</p>e", ["ab", "c", "d", "e"]),
        ("<template><p>x<template>y</template>z</template><noscript><p>x</noscript>&lt;b&gt;&nbsp; &amp; <hr/>c", ["<b> &", "c"]),
        ("a<input>b<img src=x>c<i>d</i><custom-tag>e</custom-tag>", ["a", "bcd", "e"]),
        ("end <a href='cut off", ["end"]),
        ("1 < 2 & 3", ["1 < 2 & 3"]),
        ("", []),
    ],
)
def test_body_lines(html, lines):
    assert BodyLines().read(html) == lines


def test_sites_and_pages(spark):
    rows = [
        ("http://A.example:80/x#top", "<p>Menu<p>Menu<p>One"),
        ("http://a.example:80/x#end", "<p>Menu<p>Two"),
        ("https://me:pw@a.example/y?q=1", "<p>Menu<p>Two<p>" + "long " * 500_000),
        ("https://a.example/z", None),
        ("https://b.example/", "<p>Menu"),
        ("/local", "<p>Menu"),
        ("/other", "<p>Menu"),
        (None, "<p>Menu"),
    ]
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "url string, html string, site string")
    # "http://A.example:80/x" and "http://a.example:80/x" are two addresses.
    assert sorted(map(tuple, template_lines(pages).collect())) == [("a.example", "Menu", 3, 4, 0.75), ("a.example", "Two", 2, 4, 0.5)]
    assert template_lines(pages.limit(0)).isEmpty()


def test_equals_plain_count(spark, data_root):
    folder = f"{data_root}/sf0.001"
    holders, members = defaultdict(set), defaultdict(set)
    for row in jobs.read(spark, folder, "pages").collect():
        site, page = urlsplit(row.url or "").hostname, urldefrag(row.url or "").url
        if site:
            members[site].add(page)
            for line in BodyLines().read(row.html or ""):
                holders[site, line].add(page)
    expected = {(*key, len(on), len(members[key[0]]), len(on) / len(members[key[0]])) for key, on in holders.items() if len(on) > 1}
    assert expected and set(map(tuple, jobs.page_template_lines(spark, folder).collect())) == expected
