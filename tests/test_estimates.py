"""Approximate reports checked against exact answers, and the partitioned export."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from starload.plans import approx, exports
from starload.plans.oracle_sql import REPLAY_INCREMENTS_SQL
from starload.plans.warehouse import replay_increments
from tests.conftest import duckdb_over

FOLDERS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = dict(duckdb_over(path).execute(approx.EXACT_CUSTOMERS_BY_MONTH_SQL).fetchall())
    got = {r.order_month: r.customers_estimate for r in approx.approx_distinct_customers_by_month(spark, path).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for root, total in duckdb_over(path).execute(approx.LINE_TOTALS_BY_ROOT_SQL).fetchall():
        groups[root].append(total)
    got = {r.root_category_id: (r.p50, r.p90) for r in approx.approx_line_total_quantiles(spark, path).collect()}
    assert set(got) == set(groups)
    for root, values in groups.items():
        values.sort()
        n = len(values)
        for q, estimate in zip((0.5, 0.9), got[root]):
            target = math.ceil(q * n)
            slack = 0.01 * n
            positions = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert positions and min(abs(p - target) for p in positions) <= slack, (root, q, estimate)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duckdb_over(path)
    rows = con.execute(REPLAY_INCREMENTS_SQL).fetchall()
    cols = [d[0] for d in con.description]
    pid = cols.index("product_id")
    counts = Counter(r[pid] for r in rows)
    n = len(rows)
    got = {r.product_id: r.lines_estimate for r in approx.approx_top_products(spark, path).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got, p
        if c < 0.005 * n:
            assert p not in got, p
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_sample_is_seeded_and_scaled(spark, small_dir):
    a = sorted(approx.sampled_monthly_revenue(spark, small_dir).collect())
    b = sorted(approx.sampled_monthly_revenue(spark, small_dir).collect())
    assert a == b
    exact = {m: (lines, rev) for m, lines, rev in duckdb_over(small_dir).execute(approx.EXACT_MONTHLY_LINES_SQL).fetchall()}
    for r in a:
        assert r.order_month in exact
        assert 0 < r.sampled_lines <= exact[r.order_month][0]


def test_sample_estimate_on_large_month(spark):
    """A made-up fact with one large month: the scaled estimate lands within 10%."""
    from pyspark.sql import functions as F

    fact = (
        spark.range(200_000)
        .select(
            F.col("id").alias("sales_order_id"),
            F.lit("2021-03-05 00:00:00").cast("timestamp_ntz").alias("order_date"),
            (F.col("id") % 97).alias("customer_id"),
            (F.col("id") % 13).alias("product_id"),
            F.lit(1).cast("decimal(19,4)").alias("unit_price"),
            F.lit(1).cast("smallint").alias("order_qty"),
            F.lit(0).cast("decimal(19,4)").alias("tax_amt"),
            ((F.col("id") % 50) + 1).cast("decimal(19,4)").alias("total_amount"),
        )
    )
    exact = fact.agg(F.sum("total_amount")).first()[0]
    (row,) = approx.sampled_monthly_revenue_of(fact).collect()
    assert abs(row.revenue_estimate - float(exact)) <= 0.1 * float(exact)
    assert 1500 <= row.sampled_lines <= 2500


@pytest.mark.parametrize("folder", FOLDERS)
def test_partition_export_round_trip(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    fact = replay_increments(spark, path)
    out = str(tmp_path / "export")
    back = exports.export_fact(fact, out)
    want = Counter(tuple(r) for r in fact.collect())
    got_rows = back.collect()
    got = Counter(tuple(r)[:-2] for r in got_rows)
    assert got == want
    for r in got_rows:
        if r.order_date is None:
            assert r.order_year is None and r.order_month is None
        else:
            assert (r.order_year, r.order_month) == (r.order_date.year, r.order_date.month)
    # A rerun replaces what it writes: still each row once.
    again = exports.export_fact(fact, out)
    assert Counter(tuple(r)[:-2] for r in again.collect()) == want
    # One partition read alone holds exactly that month's rows.
    dated = [r for r in got_rows if r.order_year is not None]
    if dated:
        y, m = dated[0].order_year, dated[0].order_month
        one = spark.read.parquet(f"{out}/order_year={y}/order_month={m}")
        assert one.count() == sum(1 for r in got_rows if (r.order_year, r.order_month) == (y, m))
