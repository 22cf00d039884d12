"""Loading every extract into the fact that is stored by order month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators.fact import sales_fact
from starload.plans.oracle_sql import FACT_COLUMNS_SQL, REPLAY_CTE
from starload.plans.staging import increment_batches, store_orders_by_batch
from starload.plans.warehouse import stored_fact
from starload.session import fresh_database
from starload.sinks.monthly import BEFORE_EXTRACTS, MonthlyFact
from starload.sources import Sources


def load_all_batches(fact: MonthlyFact, sources: Sources) -> None:
    """The stored rows, the initial extract whole, then each later extract after the mark."""
    fact.create()
    fact.load(stored_fact(sources.staged_sales_order), BEFORE_EXTRACTS, cut=False)
    orders = store_orders_by_batch(fact.spark, sources)
    header, detail = orders.order_header, orders.order_detail
    fact.load(sales_fact(header, detail, 0), 0, cut=False)
    for batch in increment_batches(header):
        fact.load(sales_fact(header, detail, batch), batch)


def monthly_partitioned_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log of loading every extract: rows added, removed and stored per batch and month, and the mark."""
    fact = MonthlyFact(spark, fresh_database(spark, "monthly"))
    load_all_batches(fact, Sources(spark, sf_dir))
    return fact.loads().where(f"batch_no > {BEFORE_EXTRACTS}")


# Reference SQL (DuckDB): a row counts as stored from the first batch that brings it.
MONTHLY_PARTITIONED_LOAD_SQL = REPLAY_CTE + f""",
brought AS (
    SELECT {BEFORE_EXTRACTS} AS batch_no, {FACT_COLUMNS_SQL} FROM stored
    UNION ALL SELECT batch_no, {FACT_COLUMNS_SQL} FROM cut_facts WHERE loaded
),
firsts AS (SELECT min(batch_no) AS batch_no, order_date FROM brought GROUP BY {FACT_COLUMNS_SQL}),
loads AS (
    SELECT batch_no, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS appended
    FROM brought WHERE batch_no >= 0 GROUP BY 1, 2
)
SELECT l.batch_no, l.order_month, l.appended,
       l.appended - (SELECT count(*) FROM firsts f WHERE f.batch_no = l.batch_no
                     AND CAST(date_trunc('month', f.order_date) AS DATE) IS NOT DISTINCT FROM l.order_month) AS removed,
       (SELECT count(*) FROM firsts f WHERE f.batch_no <= l.batch_no
        AND CAST(date_trunc('month', f.order_date) AS DATE) IS NOT DISTINCT FROM l.order_month) AS stored,
       coalesce((SELECT max(order_date) FROM brought b WHERE b.batch_no <= l.batch_no),
                TIMESTAMP '1900-01-01 00:00:00') AS mark
FROM loads l"""
