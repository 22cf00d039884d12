"""The language model's counts against plain Python, and its perplexity on held-out texts."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starload.llm import language_model
from starload.llm.language_model import document_scores, score_texts, seat


def test_scores_on_the_tables(spark):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        tokens = [[*(text or "").encode().lower().split(), b""] for _, text in docs]
        held = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in docs]
        counts = Counter(w for ws, h in zip(tokens, held) if not h for w in ws)
        total = sum(counts.values())
        base = lambda ws: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        want = sorted((i or -1, h, len(ws), sum(w in counts for w in ws), round(base(ws), 4)) for (i, _), h, ws in zip(docs, held, tokens))
        rows = document_scores(spark, folder).collect()
        assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == want
        assert {r.train_tokens for r in rows} == {total}
        unseen = [r for r in rows if r.held_out]
        assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
        assert all(r.score < 0 for r in rows)


def test_frequent_words_are_more_likely(spark):
    # Made-up texts; the last five documents are one word each.
    texts = ["a b a", "b a c", "a a a a", None, "c"]
    words = ["a", "b", "c", "", "never"]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(10 + i, w, False) for i, w in enumerate(words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score boolean").coalesce(1)
    got = {r.doc_id: r for r in score_texts(docs, F.col("score")).collect()}
    end = {w: got[10 + i].score for i, w in enumerate(words)}
    assert all(s < 0 for s in end.values()) and end["never"] < end["a"]
    assert score_texts(docs.limit(0), F.col("score")).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.lit(False)).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for i, r in got.items()} == {1: (3, 0, 0, 0, 0), 2: (1, 0, 0, 0, 0)}


def test_whole_words_are_contexts(spark):
    # Made-up texts: both contexts end in the same letter.
    rows = [(i, "la sol" if i % 2 else "fa mi", True) for i in range(40)] + [(50, "la sol", False), (51, "la mi", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("learn")).collect()}
    assert got[50] > got[51] + 1


def test_seating_bounds():
    rng = np.random.default_rng(1)
    customers = np.array([1, 2, 50, 100_000])
    few, many = seat(customers, np.full(4, 1e-9), 0.5, rng), seat(customers, np.full(4, 1e12), 0.5, rng)
    assert few.tolist() == [1, 1, 1, 1] and many.tolist() == customers.tolist()


def plain_model(texts: list[str], sweeps: int = 30):
    """A function of (context, word): the mean probability over Gibbs sweeps that move one customer at a time."""
    rng = np.random.default_rng(5)
    pairs = [p for t in texts for w in [[*t.split(), ""]] for p in zip(["", *w], w)]
    counts, contexts = Counter(pairs), Counter(w for _, w in set(pairs))
    estimate = lambda c: min(0.9, max(0.1, (c[1] + 1) / (c[1] + 2 * c[2] + 2)))
    discount, root_discount = estimate(Counter(counts.values())), estimate(Counter(contexts.values()))
    seats, root = {p: [] for p in counts}, {w: [] for w in contexts}
    n = Counter(u for u, _ in pairs)

    def parent(word):
        tables = sum(map(len, root.values()))
        own = root.get(word, [])
        return (sum(own) - root_discount * len(own) + (1 + root_discount * tables) / (len(contexts) + 1)) / (1 + sum(map(sum, root.values())))

    def below(context):
        return 1 + discount * sum(len(t) for (u, _), t in seats.items() if u == context)

    def come(tables, d, new):
        weights = np.array([size - d for size in tables] + [new])
        at = rng.choice(len(weights), p=weights / weights.sum())
        tables[at : at + 1] = [tables[at] + 1 if at < len(tables) else 1]
        return tables[at] == 1

    def leave(tables):
        at = rng.choice(len(tables), p=np.array(tables) / sum(tables))
        tables[at] -= 1
        return not tables[at] and tables.pop(at) == 0

    total = Counter()
    words = [*contexts, "never"]
    for sweep in range(sweeps):
        for u, w in pairs:
            if sweep and leave(seats[u, w]):
                leave(root[w])
            if come(seats[u, w], discount, below(u) * parent(w)):
                come(root[w], root_discount, (1 + root_discount * sum(map(len, root.values()))) / (len(contexts) + 1))
        if sweep >= sweeps // 3:
            for u in words:
                for w in words:
                    own = seats.get((u, w), [])
                    total[u, w] += (sum(own) - discount * len(own) + below(u) * parent(w)) / (1 + n[u]) / (sweeps - sweeps // 3)
    return lambda u, w: total[u, w]


def test_scores_against_a_plain_model(spark):
    # Made-up texts.  All customers of a word are seated at once, which is close to seating them
    # one by one only where no word holds a large share of all tables; hence twenty words.
    rng = np.random.default_rng(3)
    share = 1 / np.arange(1, 21)
    texts = [" ".join(rng.choice(list("abcdefghijklmnopqrst"), 12, p=share / share.sum())) for _ in range(40)]
    unseen = ["a b a", "e e e", "a never b", "", "c d"]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(100 + i, t, False) for i, t in enumerate(unseen)]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn")).collect()}
    probability = plain_model(texts)
    for i, text in enumerate(unseen):
        words = [*text.split(), ""]
        want = sum(math.log10(probability(u, w)) for u, w in zip(["", *words], words))
        assert abs(got[100 + i] - want) < 0.1 * len(words), (text, got[100 + i], want)


def test_pairs_learned_once_count(spark):
    # Made-up texts: every word is frequent, but its pairs with others occur once each.
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{i}" for i in rng.permutation(60)) for _ in range(8)]
    docs = [(i, t, True) for i, t in enumerate(texts)] + [(100 + i, " ".join(f"w{i}" for i in rng.permutation(60)), False) for i in range(8)]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(docs, "doc_id long, text string, learn boolean"), F.col("learn")).collect()}
    assert min(got[i] for i in range(8)) > max(got[100 + i] for i in range(8)) + 10


def test_pairs_learned_once_are_not_stored(spark, monkeypatch):
    # Made-up texts without a repeated pair: what is stored must grow with the words, not with the pairs.
    rng, rows, store = np.random.default_rng(9), [], language_model.stored

    def counted(*args, **named):
        kept = store(*args, **named)
        rows.append(kept.count())
        return kept

    monkeypatch.setattr(language_model, "stored", counted)
    texts = [(i, " ".join(f"w{j}" for j in rng.permutation(200))) for i in range(10)]
    assert score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.lit(True)).count() == 10
    assert max(rows) < 500
