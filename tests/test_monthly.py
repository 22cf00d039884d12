"""The fact stored by month: its log, its files, and loads that are stopped and run again."""

from __future__ import annotations

import pytest

from starload.plans import monthly, staging
from starload.plans.monthly import MONTHLY_PARTITIONED_LOAD_SQL, load_all_batches, monthly_partitioned_load
from starload.plans.warehouse import replay_increments
from starload.session import fresh_database
from starload.sinks.monthly import MonthlyFact
from starload.sources import Sources
from tests.compare import assert_same_rows
from tests.conftest import duckdb_over


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_log_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(monthly_partitioned_load(spark, path), duckdb_over(path).execute(MONTHLY_PARTITIONED_LOAD_SQL).fetchall())


def files_by_month(spark, fact: MonthlyFact) -> dict[str, set]:
    rows = spark.table(fact.fact).select("month", "_metadata.file_path").distinct().collect()
    return {m: {r.file_path for r in rows if r.month == m} for m in {r.month for r in rows}}


def test_only_months_with_new_rows_are_rewritten(spark, small_dir):
    s = Sources(spark, small_dir)
    fact = MonthlyFact(spark, fresh_database(spark, "monthly-files"))
    fact.create()
    fact.load(monthly.stored_fact(s.staged_sales_order), -1, cut=False)
    fact.load(monthly.sales_fact(s.order_header, s.order_detail, 0), 0, cut=False)
    before = files_by_month(spark, fact)
    fact.load(monthly.sales_fact(s.order_header, s.order_detail, 1), 1)
    after = files_by_month(spark, fact)
    touched = {r.order_month.strftime("%Y-%m") for r in fact.loads().where("batch_no = 1").collect()}
    assert touched and {m for m in after if after[m] != before.get(m)} == touched


def test_stopped_loads_are_completed(spark, small_dir, monkeypatch):
    """Stopped while the stored rows, then while the initial extract replace their months."""
    s = Sources(spark, small_dir)
    fact = MonthlyFact(spark, fresh_database(spark, "monthly-stop"))
    put, calls = MonthlyFact.put_month, []

    def stop_at_third(self, month, folder):
        calls.append(month)
        if len(calls) in (3, 25):
            raise KeyboardInterrupt
        put(self, month, folder)

    monkeypatch.setattr(MonthlyFact, "put_month", stop_at_third)
    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            load_all_batches(fact, s)
    load_all_batches(fact, s)
    assert_same_rows(fact.rows(), [tuple(r) for r in replay_increments(spark, small_dir).collect()])


def test_running_backfill_or_merge_again_changes_nothing(spark, small_dir):
    loader, s = staging.replayed_loader(spark, small_dir, "backfill-twice")
    mark = loader.mark()
    assert loader.backfill(s.order_header, s.order_detail) > 0
    assert loader.mark() == mark and loader.backfill(s.order_header, s.order_detail) == 0
    loader.merge_orders(s.order_header, s.order_detail)
    once = [tuple(r) for r in loader.table(staging.SALES_ORDER).collect()]
    loader.merge_orders(s.order_header, s.order_detail)
    assert_same_rows(loader.table(staging.SALES_ORDER), once)
