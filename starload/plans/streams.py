"""Replaying a folder's extract tables through the streaming jobs.

The extracts land as an order system delivers them: Parquet files per extract under folders
partitioned by batch_no, order lines before headers.  Extracts 0-2 land first and the job
runs until it has taken everything available; then extracts 3 onwards land and the same job
restarts from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.oracle_sql import BATCH_FACTS_CTE, FACT_COLUMNS_SQL, REPLAY_CTE
from starload.session import scratch_folder
from starload.sources import Sources
from starload.streaming.extracts import (
    DailyRevenueStream,
    IncrementalLoadStream,
    distinct_lines,
    start_line_dedup,
)

FIRST_WAVE_LAST_BATCH = 2


def land(sources: Sources, header_folder: str, detail_folder: str, first_wave: bool) -> None:
    """Append the extracts of one wave to the landing folders, lines first."""
    wave = F.col("batch_no") <= FIRST_WAVE_LAST_BATCH
    if not first_wave:
        wave = ~wave
    for table, folder in ((sources.order_detail, detail_folder), (sources.order_header, header_folder)):
        table.where(wave).write.mode("append").partitionBy("batch_no").parquet(folder)


def _in_two_waves(spark: SparkSession, sf_dir: str, purpose: str, start) -> tuple[str, str, str]:
    root = scratch_folder(spark, purpose)
    header_folder, detail_folder, output = f"{root}/landing/order_header", f"{root}/landing/order_detail", f"{root}/out"
    sources = Sources(spark, sf_dir)
    for first_wave in (True, False):
        land(sources, header_folder, detail_folder, first_wave)
        start(header_folder, detail_folder, output).awaitTermination()
    return header_folder, detail_folder, output


def _incremental(spark: SparkSession, sf_dir: str, purpose: str) -> IncrementalLoadStream:
    stored = Sources(spark, sf_dir).staged_sales_order
    jobs: list[IncrementalLoadStream] = []

    def start(header_folder, detail_folder, output):
        job = IncrementalLoadStream(spark, stored, header_folder, detail_folder, output)
        jobs.append(job)
        return job.start()

    _in_two_waves(spark, sf_dir, purpose, start)
    return jobs[-1]


def stream_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored fact after every extract, as a bag."""
    return _incremental(spark, sf_dir, "stream-incremental-load").stored_after()


def stream_late_row_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows that the running mark dropped, with the mark and the reason."""
    return _incremental(spark, sf_dir, "stream-late-row-audit").dropped()


def stream_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and lines per order day over every extract."""
    jobs: list[DailyRevenueStream] = []

    def start(header_folder, detail_folder, output):
        job = DailyRevenueStream(spark, header_folder, detail_folder, output)
        jobs.append(job)
        return job.start()

    _in_two_waves(spark, sf_dir, "stream-daily-revenue", start)
    return jobs[-1].totals()


def stream_dedup_detail_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct order line once."""
    def start(header_folder, detail_folder, output):
        return start_line_dedup(spark, detail_folder, output)

    _, _, output = _in_two_waves(spark, sf_dir, "stream-dedup-detail-lines", start)
    return distinct_lines(spark, output)


# -- reference SQL (DuckDB), over the whole tables ---------------------------------------

# The stored fact after every extract, as a bag (stored rows plus appended rows).
STREAM_INCREMENTAL_LOAD_SQL = REPLAY_CTE + "\nSELECT * FROM replayed"

# Rows of extracts 1 onwards that the running mark dropped, with the mark and reason.
STREAM_LATE_ROW_AUDIT_SQL = (
    REPLAY_CTE
    + f"""
SELECT batch_no, mark, {FACT_COLUMNS_SQL},
       CASE WHEN order_date IS NULL THEN 'undated' WHEN order_date = mark THEN 'on_mark'
            ELSE 'before_mark' END AS reason
FROM cut_facts WHERE batch_no >= 1 AND NOT loaded"""
)

# Revenue and line count per order day over every extract's fact rows, no cut-off.
STREAM_DAILY_REVENUE_SQL = (
    "WITH"
    + BATCH_FACTS_CTE
    + """
SELECT CAST(order_date AS DATE) AS order_day, CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue,
       count(*) AS lines
FROM batch_facts WHERE order_date IS NOT NULL GROUP BY 1"""
)

# Each distinct order line once, all columns compared.
STREAM_DEDUP_DETAIL_LINES_SQL = """
SELECT DISTINCT sales_order_id, batch_no, sales_order_detail_id, order_qty, product_id, unit_price,
       unit_price_discount, modified_date
FROM order_detail"""
