"""The main text of web pages, chosen by boosted trees over the nodes of each page.

Nodes are described by the density of text and links in their subtree, the words in
their attributes, their depth and their siblings, but not by the kind of element, so that
an article's lists, tables, quotes and code count like its paragraphs.  The trees learn from a bounded sample
of pages, labelled by the meaning of elements and attributes where a page states it and
by text density elsewhere; half of the sample is learned without those cues as well, so
that pages lacking them are understood.  A page's nodes are then decided together: what
lies in a rejected node is rejected, at the least total cost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.boosting import BoostedTrees
from starload.llm.html_tree import Node, parse
from starload.llm.texts import map_texts

# Pages that the trees learn from, about.
TRAINING_PAGES = 1000

# Elements and attribute words that mark other matter than the main text, and the main text.
OTHER_TAGS = frozenset("nav footer aside form menu dialog button fieldset".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " copyright disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice"
    " pagination pager popup promo promoted promotion related reply replies respond share sharing sidebar signup"
    " social sponsor sponsored subscribe subscription toolbar widget".split()
)
MAIN_TAGS = frozenset("article main".split())
MAIN_WORDS = frozenset("article articlebody body content entry main post story text".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Columns of a node's features.
CUES = (0, 1, 2, 3)
DEPTH = 11


def describe(nodes: list[Node]) -> np.ndarray:
    """One row of features for each node."""
    n = len(nodes)
    chars, linked, tags, stops, texts, children = (np.zeros(n) for _ in range(6))
    depth, order, other, main = (np.zeros(n) for _ in range(4))
    for i, node in enumerate(nodes):
        p = node.parent
        if p >= 0:
            depth[i], order[i] = depth[p] + 1, children[p]
            children[p] += 1
            other[i], main[i] = other[p], main[p]
        # A page's header is other matter, an article's header belongs to it.
        marks = node.tag in OTHER_TAGS or (node.tag == "header" and not main[i]) or bool(node.tokens & OTHER_WORDS)
        other[i] = max(other[i], marks)
        main[i] = max(main[i], node.tag in MAIN_TAGS or bool(node.tokens & MAIN_WORDS))
        if node.tag == "text":
            chars[i], linked[i], texts[i] = len(node.text), node.linked, 1
            stops[i] = sum(map(node.text.count, ".,;!?"))
    for i in range(n - 1, 0, -1):
        p = nodes[i].parent
        for total in (chars, linked, stops, texts):
            total[p] += total[i]
        tags[p] += tags[i] + 1
    parents = np.array([max(node.parent, 0) for node in nodes])
    kind = [node.tag if node.tag != "text" else nodes[node.parent].tag for node in nodes]
    return np.stack(
        [
            other,
            main,
            other[parents],
            main[parents],
            np.array([k in HEADINGS for k in kind], float),
            np.log1p(chars),
            np.log1p(chars / (tags + 1)),
            linked / np.maximum(chars, 1),
            stops / np.maximum(chars, 1),
            chars / max(chars[0], 1),
            np.log1p(texts),
            depth,
            order,
            np.log1p(children[parents]),
            np.log1p(chars[parents]),
        ],
        axis=1,
    )


def label(nodes: list[Node], x: np.ndarray) -> np.ndarray:
    """1 for nodes with main text, 0 for others, as the page's own cues or else its densities say."""
    stated = any(node.tag in MAIN_TAGS for node in nodes)
    dense = (x[:, 5] > np.log1p(80)) & (x[:, 7] < 0.3)
    text = np.array([node.tag == "text" for node in nodes])
    is_main = text & (x[:, 0] == 0) & ((x[:, 1] == 1) if stated else dense)
    for i in range(len(nodes) - 1, 0, -1):
        is_main[nodes[i].parent] |= is_main[i]
    return is_main.astype(float)


def choose(nodes: list[Node], score: np.ndarray) -> list[str]:
    """The main texts in page order, from each node's log odds of holding main text.

    From the leaves up, each node takes the better of rejecting its whole subtree or
    accepting itself and the best of each child, so no accepted node has a rejected ancestor.
    """
    accept, reject = score.copy(), np.zeros(len(nodes))
    for i in range(len(nodes) - 1, 0, -1):
        accept[nodes[i].parent] += max(accept[i], reject[i])
    accept[0] = np.inf
    kept = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes):
        kept[i] = accept[i] > 0 and (i == 0 or kept[node.parent])
    return [node.text for i, node in enumerate(nodes) if kept[i] and node.tag == "text"]


def fit_pages(pages: DataFrame, html: str = "html", sample: int = TRAINING_PAGES) -> BoostedTrees:
    """Trees learned from about `sample` pages."""
    rows = max(pages.count(), 1)
    chosen = pages.where(F.rand(1) < min(1.0, sample / rows))

    def worker(texts):
        described = [(nodes, describe(nodes)) for nodes in map(parse, texts)]
        return [[x.ravel().tolist() for _, x in described], [label(nodes, x).tolist() for nodes, x in described]]

    found = map_texts(chosen, lambda: worker, "x array<double>, y array<double>", html, keep=()).collect()
    if not found:
        return BoostedTrees().fit(np.zeros((0, 15)), np.zeros(0))
    y = np.concatenate([r.y for r in found])
    x = np.concatenate([r.x for r in found]).reshape(len(y), -1)
    # Sites nest their pages in different numbers of elements, which says nothing about a node.
    rng = np.random.default_rng(1)
    x[:, DEPTH] += np.repeat(rng.integers(-3, 4, len(found)), [len(r.y) for r in found])
    blind = x.copy()
    blind[:, CUES] = 0
    half = rng.random(len(y)) < 0.5
    return BoostedTrees().fit(np.concatenate([x, blind[half]]), np.concatenate([y, y[half]]))


def extract_main_text(pages: DataFrame, trees: BoostedTrees, html: str = "html", keep=("page_id", "url")) -> DataFrame:
    """The keep columns with text: the main text's blocks, two line breaks between them.

    A null or empty page, and one without main text, give the empty string.
    """

    def worker(texts):
        parsed = [parse(t) for t in texts]
        described = [describe(nodes) for nodes in parsed]
        scores = np.split(trees.score(np.concatenate(described)), np.cumsum([len(d) for d in described])[:-1])
        return [["\n\n".join(choose(nodes, s)) for nodes, s in zip(parsed, scores)]]

    return map_texts(pages, lambda: worker, "text string", html, keep)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages, fit_pages(pages)).withColumn("n_chars", F.length("text").cast("long"))
