"""The warehouse fact: the stored fact after loading every extract in batch order.

S starts as the stored fact.  The initial extract (batch 0) is appended whole; each
later batch b is cut at the mark left by the loads before it; finally whole-row
duplicates are removed.  The cut-off marks come from batch_marks, so the whole
replay is one declarative plan: one join of headers to lines, one small aggregate per
batch, one distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dedup import distinct_rows
from starload.operators.fact import batch_facts, dated_orders, sales_fact
from starload.operators.marks import after_mark, batch_marks, drop_reason, high_water_mark
from starload.schemas import FACT_COLUMNS, SALES_ORDER
from starload.sources import Sources, bind_columns


def stored_fact(stored: DataFrame) -> DataFrame:
    """The stored fact's eight columns by name, in table order and types."""
    return stored.select(*[F.col(f.name).cast(f.dtype).alias(f.name) for f in SALES_ORDER.fields])


def header_batches(header: DataFrame) -> DataFrame:
    """batch_no of every extract that has header rows."""
    return bind_columns(header, {"batch_no": "int"}, "order_header").distinct()


def cut_batches(stored: DataFrame, header: DataFrame, detail: DataFrame) -> DataFrame:
    """Every FACT(b) row with batch_no, its batch's mark and whether it is loaded.

    Batch 0 is loaded whole; a later batch keeps rows dated strictly after its mark.
    The marks table holds one row per extract batch, so broadcasting it is bounded by
    the number of extracts, never by the data.
    """
    facts = batch_facts(header, detail)
    marks = batch_marks(stored, dated_orders(header, detail), header_batches(header)).select("batch_no", "mark")
    cut = facts.join(F.broadcast(marks), "batch_no", "left")
    return cut.withColumn("loaded", (F.col("batch_no") == 0) | F.coalesce(after_mark(F.col("mark")), F.lit(False)))


def replayed_rows(stored: DataFrame, header: DataFrame, detail: DataFrame) -> DataFrame:
    """S as a bag before duplicate removal: stored rows plus every loaded batch row."""
    loaded = cut_batches(stored, header, detail).where("loaded").select(*FACT_COLUMNS)
    return stored_fact(stored).unionByName(loaded)


def warehouse_fact(stored: DataFrame, header: DataFrame, detail: DataFrame) -> DataFrame:
    """F: each distinct row of the fully replayed stored fact once."""
    return distinct_rows(replayed_rows(stored, header, detail))


def warehouse_fact_of(sources: Sources) -> DataFrame:
    return warehouse_fact(sources.staged_sales_order, sources.order_header, sources.order_detail)


def after_initial_load(stored: DataFrame, header: DataFrame, detail: DataFrame) -> DataFrame:
    """The stored fact after the unguarded initial load: stored rows plus FACT(0)."""
    return stored_fact(stored).unionByName(sales_fact(header, detail, 0))


# -- jobs -------------------------------------------------------------------------


def replay_increments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Warehouse fact after loading the initial and every later extract in order."""
    return warehouse_fact_of(Sources(spark, sf_dir))


def fact_high_water_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mark after the initial load: latest order date of stored rows plus FACT(0)."""
    s = Sources(spark, sf_dir)
    return high_water_mark(after_initial_load(s.staged_sales_order, s.order_header, s.order_detail))


def increment_marks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per incremental batch: its mark, fact rows, rows appended and rows dropped."""
    s = Sources(spark, sf_dir)
    cut = cut_batches(s.staged_sales_order, s.order_header, s.order_detail)
    counts = cut.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if("loaded").alias("appended")
    )
    marks = batch_marks(
        s.staged_sales_order, dated_orders(s.order_header, s.order_detail), header_batches(s.order_header)
    )
    return (
        marks.where(F.col("batch_no") > 0)
        .join(counts, "batch_no", "left")
        .select(
            "batch_no",
            "mark",
            F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
            F.coalesce("appended", F.lit(0)).cast("bigint").alias("appended"),
            (F.coalesce("fact_rows", F.lit(0)) - F.coalesce("appended", F.lit(0))).cast("bigint").alias("dropped"),
        )
    )


def batch_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per extract batch: raw header and line rows, fact rows, rows loaded and dropped."""
    s = Sources(spark, sf_dir)
    headers = bind_columns(s.order_header, {"batch_no": "int"}, "order_header").groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("header_rows")
    )
    lines = bind_columns(s.order_detail, {"batch_no": "int"}, "order_detail").groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("detail_rows")
    )
    cut = cut_batches(s.staged_sales_order, s.order_header, s.order_detail)
    facts = cut.groupBy("batch_no").agg(F.count(F.lit(1)).alias("fact_rows"), F.count_if("loaded").alias("loaded"))
    z = F.lit(0)
    return (
        headers.join(lines, "batch_no", "full")
        .join(facts, "batch_no", "left")
        .select(
            F.col("batch_no").cast("int"),
            F.coalesce("header_rows", z).cast("bigint").alias("header_rows"),
            F.coalesce("detail_rows", z).cast("bigint").alias("detail_rows"),
            F.coalesce("fact_rows", z).cast("bigint").alias("fact_rows"),
            F.coalesce("loaded", z).cast("bigint").alias("loaded"),
            (F.coalesce("fact_rows", z) - F.coalesce("loaded", z)).cast("bigint").alias("dropped"),
        )
    )


def late_increment_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """FACT(1) rows the strict cut-off drops, with 'undated', 'on_mark' or 'before_mark'.

    Batch 1's mark is the latest date of the stored rows plus FACT(0), the same value
    the incremental load reads after the initial load.
    """
    s = Sources(spark, sf_dir)
    cut = cut_batches(s.staged_sales_order, s.order_header, s.order_detail)
    return cut.where((F.col("batch_no") == 1) & ~F.col("loaded")).select(
        *FACT_COLUMNS, drop_reason(F.col("mark")).alias("reason")
    )


def union_batch_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """FACT(b) of every extract batch stacked with batch_no, no cut-off or dedup."""
    s = Sources(spark, sf_dir)
    return batch_facts(s.order_header, s.order_detail).select("batch_no", *FACT_COLUMNS)
