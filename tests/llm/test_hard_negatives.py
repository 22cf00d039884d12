"""Hard negatives against comparing every pair of made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from starload.llm import hard_negatives as module
from starload.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute(rows, every, positives, negatives, window):
    usable = {}
    for i, vector, label, _ in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * x) for x in vector]
        usable[i] = min(usable.get(i, (str(label), whole)), (str(label), whole))
    out = []
    for a, (label, query) in usable.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(query, v)), i, l) for i, (l, v) in usable.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            inside = [s for s in scores if s[2] != label and window[0] * -p <= 100 * -s[0] <= window[1] * -p]
            out += [(a, i, rank, s[1], -p, -s[0]) for rank, s in enumerate(inside[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("slice_rows,group_anchors", [(8192, 16384), (60, 7)])
def test_every_pair(spark, monkeypatch, slice_rows, group_anchors):
    monkeypatch.setattr(module, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(module, "GROUP_ANCHORS", group_anchors)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(20)] for _ in range(3)]
    rows = [(i, [c + rng.gauss(0, 0.15) for c in centres[i % 3]], rng.randrange(4), "x") for i in range(300)]
    # Many equal vectors, repeated ids, missing and odd values, short and empty vectors.
    rows += [(i, rows[8][1], 1 + i % 2, None) for i in range(300, 360)] + [rows[0], (10, rows[11][1], 0, "again")]
    rows += [(1000, None, 1, ""), (1010, rows[0][1], None, ""), (1020, [math.nan] * 20, 1, ""), (1030, [math.inf] * 20, 1, "")]
    rows += [(1040, [None] * 20, 1, ""), (1050, [], 1, ""), (1060, rows[1][1][:5], 2, ""), (1070, [0.0] * 20, 3, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    rows = [tuple(r) for r in table.collect()]
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4, (30, 90)).collect()
    want = brute(rows, 10, 3, 4, (30, 90))
    assert len(want) > 200
    assert sorted(map(tuple, got)) == want


def test_nothing_to_compare(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    lonely = spark.createDataFrame([(0, [1.0], 1, None)], SCHEMA)
    assert hard_negatives(lonely, F.col("vec_id") % 10 == 0).count() == 0
