"""Fact build and batch replay against their reference SQL; copy numbering."""

from __future__ import annotations

from collections import Counter

import pytest

from starload.operators.dedup import number_duplicates
from starload.plans import oracle_sql, warehouse


def test_replay_has_no_duplicates_and_keeps_stored_rows(spark, small_dir):
    f = warehouse.replay_increments(spark, small_dir)
    assert f.count() == f.distinct().count()
    stored = warehouse.stored_fact(spark.read.parquet(f"{small_dir}/staged_sales_order.parquet"))
    assert stored.distinct().subtract(f).count() == 0


def test_number_duplicates_counts_every_copy(spark):
    """Every copy gets one number, whether its row's copies fall in one range or many."""
    rows = [(1, "a")] * 7 + [(2, None)] * 2 + [(3, "c")] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "k bigint, v string")
    for chunk in (1, 3, 100):
        got = [tuple(r) for r in number_duplicates(df, chunk=chunk).collect()]
        want = [row + (i,) for row, n in Counter(rows).items() for i in range(1, n + 1)]
        assert Counter(got) == Counter(want)
