"""Main text of the stored pages and of hand-made ones."""

from __future__ import annotations

import html
import os
import re

from starload.llm.html_tree import parse
from starload.llm.main_text import extract_main_text, fit_pages, page_texts

LONG = "This is a long paragraph of plain prose, with commas, that tells a story. It goes on for a while."
# Made-up pages: other element names, broken markup, comments, forms and notices.
PAGES = [
    (
        f"<html><body><header>Site name</header><div class='cookie-notice'>We use cookies, accept them.</div>"
        f"<div id=content><h1>A title</h1><p>{LONG}<p>5 &lt; 6 &amp; caf&eacute;<br>next&nbsp;line <a href=x>link</a> {LONG}</div>"
        f"<section class=comments><p>{LONG}</p></section><aside><p>{LONG}</p></aside>"
        f"<form><label>Mail</label><button>Send</button></form><script>var a = '<p>no</p>'</script><footer>end</footer>",
        f"A title\n\n{LONG}\n\n5 < 6 & café next line link {LONG}",
    ),
    (
        f"<body><nav><ul><li><a href=/>Home</a><li><a href=/b>Shop</a></ul></nav><article><h1>Bread</h1><p>{LONG}</p>"
        f"<ul><li>flour</li><li>{LONG}</li></ul><ol><li>mix, then wait</ol><table><tr><th>what</th><td>500 g</td></tr></table>"
        f"<pre>bake  --hot</pre><blockquote>{LONG}</blockquote><figure><img src=x><figcaption>A loaf</figcaption></figure>"
        f"<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds. {LONG}</p></article><div class=sidebar><ul><li>Top ten</li></ul></div>"
        f"<footer><ul><li><a href=/c>Contact</a></ul></footer>",
        f"Bread\n\n{LONG}\n\nflour\n\n{LONG}\n\nmix, then wait\n\nwhat\n\n500 g\n\nbake --hot\n\n{LONG}\n\nA loaf\n\nSo a=2 holds. {LONG}",
    ),
    ("", ""),
    (None, ""),
    ("<!-- only a comment", ""),
]


def truth(page: str) -> str:
    """The article of a page that marks it, its blocks told by paragraph and heading tags."""
    article = re.search("<article>(.*)</article>", page, re.S)[1]
    blocks = (re.sub("<br>", " ", b) for b in re.split("</?(?:p|h1)>", article))
    blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks)
    return "\n\n".join(b for b in blocks if b)


def test_stored_pages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    want = {r.page_id: truth(r.html) for r in pages.collect()}
    got = {r.page_id: r.text for r in page_texts(spark, folder).collect()}
    assert len(got) == len(want)
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)


def test_other_pages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    trees = fit_pages(spark.read.parquet(f"{folder}/pages.parquet"))
    pages = spark.createDataFrame([(i, p, "x") for i, (p, _) in enumerate(PAGES)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages, trees, keep=("page_id", "text")).collect()}
    assert [got[i] for i in range(len(PAGES))] == [want for _, want in PAGES]
    empty = pages.limit(0).withColumnRenamed("text", "url")
    assert extract_main_text(empty, fit_pages(empty)).count() == 0


def test_broken_markup_is_read_in_linear_time():
    for piece in ("<a b='", "<div ", "<p><b>", "</p></div>", "<!--", "<"):
        assert parse(piece * 20_000)


def test_text_after_self_closed_images_and_open_heads_is_kept():
    # Made-up pages.
    read = lambda page: [n.text for n in parse(page) if n.tag == "text"]
    assert read("<p>one</p><svg class='a>b' /><p>two</p><math/><p>three</p><svg><text>no</text></svg>four") == ["one", "two", "three", "four"]
    assert read("<head><title>Use of <b> and <p></title><meta charset=x><link href=y><p>one<p>two") == ["one", "two"]
    assert read("<html><head><title>no</title>\n<a href=x>one</a> two") == ["one two"]
    assert read("<head><title>no</title></head><body>one") == read("<head><title>no<body>one") == ["one"]
    assert parse("<head><title>no</title><div>one</div>")[-2].parent == 0
