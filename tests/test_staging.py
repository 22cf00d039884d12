"""Load jobs over catalog tables against their reference SQL, and restart safety."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from starload.operators.fact import sales_fact
from starload.plans import staging, warehouse
from starload.sinks.catalog import replace_with_distinct
from starload.sources import Sources
from tests.compare import assert_same_rows
from tests.conftest import duckdb_over

CASES = [
    (staging.create_target_tables, staging.CREATE_TARGET_TABLES_SQL),
    (staging.initial_load, staging.INITIAL_LOAD_SQL),
    (staging.incremental_load, staging.INCREMENTAL_LOAD_SQL),
    (staging.customer_dimension_load, staging.CUSTOMER_DIMENSION_LOAD_SQL),
    (staging.product_dimension_load, staging.PRODUCT_DIMENSION_LOAD_SQL),
    (staging.dedup_fact_table, staging.DEDUP_FACT_TABLE_SQL),
    (staging.dedup_customer_table, staging.DEDUP_CUSTOMER_TABLE_SQL),
    (staging.dedup_product_table, staging.DEDUP_PRODUCT_TABLE_SQL),
    (staging.staging_run, staging.STAGING_RUN_SQL),
    (staging.staging_run_customer_table, staging.STAGING_RUN_CUSTOMER_TABLE_SQL),
    (staging.staging_run_product_table, staging.STAGING_RUN_PRODUCT_TABLE_SQL),
    (staging.staging_rerun, staging.STAGING_RUN_SQL),
    (staging.merge_customer_snapshot, staging.MERGE_CUSTOMER_SNAPSHOT_SQL),
    (staging.backfill_late_rows, staging.BACKFILL_LATE_ROWS_SQL),
    (staging.merge_order_extracts, staging.MERGE_ORDER_EXTRACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duckdb_over(odd_dir).execute(sql).fetchall())


def test_loader_replay_equals_declarative_replay(spark, small_dir):
    loaded = staging.replay_increments(spark, small_dir)
    declared = warehouse.replay_increments(spark, small_dir)
    assert_same_rows(loaded, [tuple(r) for r in declared.collect()])


def test_stop_during_dedup_leaves_a_complete_table(spark, small_dir, monkeypatch):
    """Stopped twice at each step of the replacement, the table always holds all its old or all its new rows."""
    loader, _ = staging.loader_for(spark, small_dir, "stop")
    before = [tuple(r) for r in loader.table(staging.SALES_ORDER).collect()]

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    run_sql = type(spark).sql
    no_change = lambda self, query, *args, **kwargs: stop() if query.startswith("ALTER") else run_sql(self, query, *args, **kwargs)
    steps = [
        (DataFrameWriter, "parquet", stop, before),
        (type(spark), "sql", no_change, before),
        (type(spark.catalog), "refreshTable", stop, set(before)),
    ]
    for kind, name, broken, want in steps:
        for _ in range(2):
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(kind, name, broken)
                replace_with_distinct(spark, loader.fact_table)
            spark.catalog.refreshTable(loader.fact_table)
            assert_same_rows(spark.table(loader.fact_table), list(want))
    assert replace_with_distinct(spark, loader.fact_table) == 0
    assert_same_rows(loader.table(staging.SALES_ORDER), list(set(before)))


def test_rerun_changes_nothing(spark, small_dir):
    loader, s = staging.loader_for(spark, small_dir, "twice")
    loader.run(s)
    once = [tuple(r) for r in loader.table(staging.SALES_ORDER).collect()]
    customers = [tuple(r) for r in loader.table(staging.CUSTOMER).collect()]
    loader.run(s)
    assert_same_rows(loader.table(staging.SALES_ORDER), once)
    assert_same_rows(loader.table(staging.CUSTOMER), customers)


def test_a_load_reads_only_the_files_of_its_batch(spark, small_dir):
    sources = Sources(spark, small_dir)
    orders = staging.store_orders_by_batch(spark, sources)
    fact = sales_fact(orders.order_header, orders.order_detail, 1)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(batch_no") == 2
    assert_same_rows(fact, [tuple(r) for r in sales_fact(sources.order_header, sources.order_detail, 1).collect()])
