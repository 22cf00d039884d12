"""Spelling variants against comparing every pair of made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starload.llm import spelling
from starload.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(texts):
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if k >= 3 and len(w) >= 5}
    near = {w: sorted((-n[v], v) for v in n if one_edit(w, v)) for w in n}
    form = {w: v[0] for w, v in near.items() if v and -v[0][0] >= 2 * n[w]}
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root][1]
        rows.append((w, form[w][1] if w in form else None, root, n[w], len(near[w]), -form[w][0] if w in form else None))
    return sorted(rows, key=str)


@pytest.mark.parametrize("blocks,edits", [(1 << 23, 1 << 19), (2, 7)])
def test_every_pair(spark, monkeypatch, blocks, edits):
    """Also with filters far too small for the vocabulary, which let nearly every edit through."""
    monkeypatch.setattr(spelling, "MOST_BLOCKS", blocks)
    monkeypatch.setattr(spelling, "EDITS", edits)
    rng = random.Random(11)
    words = ["".join(rng.choices("abÉé", k=rng.randrange(4, 8))) for _ in range(250)]
    # A chain of ever more frequent forms, ties, doubled letters and a long word.
    texts = [" ".join(rng.choices(words, k=50)) for _ in range(60)]
    texts += ["chains " * 3 + "chain-" * 7 + "CHAIN chaine " * 16 + "chaines" + " chaines" * 80, "aabbb aabbbb " * 4]
    texts += [None, "", "1 2 3 _", "x" * 3000 + " " + "x" * 2999 + "y", *["x" * 3000, "x" * 2999 + "y"] * 3, texts[0]]
    docs = spark.createDataFrame([(t, "other") for t in texts], "text string, word string")
    got = sorted(map(tuple, spelling_variants(docs).collect()), key=str)
    assert len(got) > 100 and got == brute(texts)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("short words",)], "text string")
    assert spelling_variants(docs).count() == 0 and spelling_variants(docs.limit(0)).count() == 0
