"""Fingerprint links and groups against comparing every pair."""

from __future__ import annotations

import random

import xxhash
from starload.llm.components import connected_components
from starload.llm.near_copies import fingerprint_links, near_copy_groups, simhash


def brute_components(links, nodes) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(400, 480)] + [(9, 8), (8, 7), (7, 9)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)]
    want = brute_components(links, {n for a, b in links if a != b for n in (a, b)})
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(want) and {r.node: r.root for r in got} == want


def test_links_reach_every_pair(spark):
    rng = random.Random(7)
    values = {0, -1, 1 << 62}
    for _ in range(40):
        seed = rng.getrandbits(64)
        for _ in range(12):
            values.add(seed ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    values = sorted({v - (1 << 64) if v >= 1 << 63 else v for v in values})
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for block in (4096, 3):
        links = [(r.a, r.b) for r in fingerprint_links(df, block=block).collect()]
        assert {tuple(sorted(l)) for l in links} <= set(near)
        assert brute_components(links, values) == brute_components(near, values)


def test_filed_fingerprints_are_not_broadcast(spark):
    """They are over thirty times as many as the fingerprints, which Spark's estimate of their size leaves out."""
    links = fingerprint_links(spark.range(0, 4000, 7).withColumnRenamed("id", "fingerprint").checkpoint())
    assert links.count() > 0
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_simhash_by_definition():
    def slow(text):
        words = text.lower().split(" ")
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))

    for text in ("one", "one two", "One two three", "a b c d a b c d", "ä ö ü ß é"):
        assert simhash(text) & (1 << 64) - 1 == slow(text)
    assert simhash(None) == simhash("") == simhash(" \n\t") == 0
    assert simhash("A\x0bB  c") == simhash("a b c") and simhash("Ä b") != simhash("ä b")


def test_groups_of_odd_rows(spark):
    # Made-up rows: copies, repeated and missing ids, empty texts and columns named like the results.
    rows = [
        (5, "the same words here", "x"),
        (3, "the same words here", "y"),
        (None, "the same words here", "y"),
        (3, "another text with other words", "z"),
        (3, "another text with other words", "z"),
        (9, None, None),
        (8, "", None),
        (None, "lonely text of its own", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = near_copy_groups(docs, keep=("doc_id", "text")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == sorted(
        [(5, 3), (3, 3), (0, 3), (3, 3), (3, 3), (9, 8), (8, 8), (0, 0)]
    )
    kept = [r.text for r in got if r.first]
    assert len(kept) == 4 and set(kept) == {rows[0][1], rows[3][1], "", rows[7][1]}
    assert near_copy_groups(docs.limit(0)).count() == 0
