"""Main text of pages: markup, template comparison and odd pages."""

import random

from civitas.llm import html_text as module
from civitas.llm.html_text import main_text, shared_lines


def texts(spark, rows):
    frame = spark.createDataFrame([(i, u, h, "clash") for i, u, h in rows], "page_id int, url string, html string, lines string")
    return {r.page_id: r.text for r in main_text(frame).collect()}


ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Fish &amp; chips&nbsp;&copy;</h1><p>One <b>bold</b>
 word<p>Two<br>lines<script>var t="</p>";</script><div class="ad">Buy</div><form>Name <input></form><!-- note -->
<section id="comments"><p>First!</p></section></article><aside>Side</aside><footer>End</footer></body></html>"""


def test_marked_article(spark):
    assert texts(spark, [(1, "http://a/x", ARTICLE)]) == {1: "Fish & chips ©\nOne bold word\nTwo lines"}


def test_articles_keep_their_sections_and_formulas(spark):
    body = "<h2 id=search>Search</h2><section id=navigation><h3 id=comments>Comments</h3><p>At sea</p></section>"
    formula = "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p><div id=comments>First!</div>"
    assert texts(spark, [(1, "http://a/", f"<article>{body}{formula}</article>")]) == {1: "Search\nComments\nAt sea\nSo x=2 holds."}


def test_wrappers_of_an_article_are_no_furniture(spark):
    story = "<article><h1>Title</h1><p>Story</p></article>"
    wrappers = ["div class='site has-sidebar'", "div class='no-sidebar'", "div class='elementor-widget-container'", "div class='sidebar'", "form", "div><form", "aside", "main><div class=widget"]
    rows = [(i, f"http://h{i}/", f"<body><{w}><nav>Menu</nav>{story}<div class=share>Share</div>") for i, w in enumerate(wrappers)]
    assert texts(spark, rows) == dict.fromkeys(range(len(wrappers)), "Title\nStory")
    others = "<aside><article>Teaser</article></aside><div id=comments><article class=comment-body>First!</article></div>"
    odd = [(1, "http://a/", f"<main>{story}{others}</main>"), (2, "http://b/", story + others), (3, "http://c/", "<form><p>Text <span class=ad>Buy</span> goes on</p><nav>Menu</nav></form>")]
    assert texts(spark, odd) == {1: "Title\nStory", 2: "Title\nStory", 3: "Text goes on"}


def page(*lines):
    return "<body>" + "".join(f"<div>{line}</div>" for line in lines)


def test_template_lines_of_a_site_are_deleted(spark):
    rows = [(i, f"http://host/news/{i}", page("Welcome", "All news", f"Story {i}", "Same twice", f"More {i}", "Contact us")) for i in range(40)]
    rows += [(100, "http://host/news/5", rows[5][2]), (200, "http://alone/x", page("Only", "page"))]
    got = texts(spark, rows)
    assert all(got[i] == f"Story {i}\nMore {i}" for i in range(40)) and got[100] == got[5] and got[200] == "Only\npage"


def test_neighbours_are_found_across_partitions(spark):
    rows = [(i, f"http://host/{i:03}", page("Welcome", f"Story {i // 20}", "Contact us")) for i in range(60)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    try:
        spark.conf.set(coalesce, "false")
        for parts in (1, 7, 60):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert texts(spark, rows) == {i: f"Story {i // 20}" for i in range(60)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset(coalesce)


def test_articles_keep_passages_they_share(spark):
    rows = [(i, f"http://h/{i}", f"<p>Top</p><article><p>Shared passage</p><p>Own {i}</p></article>") for i in range(3)]
    assert texts(spark, rows) == {i: f"Shared passage\nOwn {i}" for i in range(3)}


def test_articles_on_every_page_are_template(spark):
    notice = "<article><h2>Our paper</h2><p>Read it daily</p></article>"
    rows = [(i, f"http://h/{i}", f"{notice}<article><p>Shared passage</p><p>Own {i}</p></article>") for i in range(3)]
    rows += [(10, "http://short/a", "<article><p>One</p></article>"), (11, "http://short/b", "<article><p>One</p><p>Two</p></article>")]
    assert texts(spark, rows) == {i: f"Shared passage\nOwn {i}" for i in range(3)} | {10: "One", 11: "One\nTwo"}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, None, ""), (3, "x", "plain < text"), (4, "", "<p>" * 3000 + "deep"), (5, "http://h/a", "<article></article>"), (6, "http://h/b", "</div></p>&#0;&bogus;")]
    got = texts(spark, rows)
    assert got[1] == got[2] == got[5] == "" and got[3] == "plain < text" and got[4] == "deep" and "&bogus;" in got[6]
    assert texts(spark, []) == {}


def test_shared_lines_are_a_longest_common_subsequence():
    assert shared_lines(list("abcde"), list("xbaced")) in ({0, 2, 3}, {1, 2, 3}, {1, 2, 4}, {0, 2, 4})
    assert shared_lines(["x"] * 5, ["x"] * 3) == {0, 1, 2} and shared_lines([], ["a"]) == set()


def longest_common(a, b):
    """Length of a longest common subsequence by the textbook table."""
    row = [0] * (len(b) + 1)
    for x in a:
        above = row[:]
        for j, y in enumerate(b):
            row[j + 1] = above[j] + 1 if x == y else max(above[j + 1], row[j])
    return row[-1]


def test_repeated_lines_align_as_well_as_possible(monkeypatch):
    assert shared_lines(["Share", "Home", "Share"], ["Home", "Share"]) == {1, 2}
    rng = random.Random(5)
    for bits in (module.COMPARED_BITS, 6):
        monkeypatch.setattr(module, "COMPARED_BITS", bits)
        for _ in range(2000):
            a, b = (rng.choices("abcd"[: rng.randrange(1, 5)], k=rng.randrange(0, 20)) for _ in range(2))
            found = [a[i] for i in sorted(shared_lines(a, b))]
            rest = iter(b)
            assert len(found) == longest_common(a, b) and all(x in rest for x in found), (a, b)
