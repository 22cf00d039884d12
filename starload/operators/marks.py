"""High-water mark and the after-the-mark cut-off.

The mark is the greatest non-null order date of the stored fact, 1900-01-01 when
there is none.  An incremental batch keeps only rows dated strictly after it: rows
on the mark, earlier or undated are dropped.

Replaying batches 1..n in order, each cut at the mark left by the previous one,
looks sequential but is not: a batch either appends its latest row (when that row is
after the mark) or appends nothing, so the mark before batch b is simply the running
maximum of the stored maximum and the batch maxima of all earlier batches.  That is
one aggregate per batch and a window over one row per batch, so every batch is cut in
a single pass with no loop over batches on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MARK = "1900-01-01 00:00:00"


def default_mark() -> Column:
    return F.lit(DEFAULT_MARK).cast("timestamp_ntz")


def high_water_mark(fact: DataFrame) -> DataFrame:
    """One row, one column `mark`: greatest non-null order_date, or 1900-01-01."""
    return fact.agg(F.coalesce(F.max("order_date"), default_mark()).alias("mark"))


def batch_marks(stored: DataFrame, facts: DataFrame, batches: DataFrame) -> DataFrame:
    """mark per batch_no when loading batches in ascending order.

    stored: the stored fact before batch 0; facts: rows with batch_no and
    order_date, either FACT(b) rows of all batches or the dated orders they come
    from (only each batch's greatest order_date matters); batches: one row per batch_no that exists (a batch with no fact rows
    still gets a mark).  Batch 0 is the initial load and is appended whole, so its
    mark is informational only; later batches are cut at their mark.  Returns
    batch_no, mark, batch_max (greatest order date of the batch's fact rows).
    """
    per_batch = batches.select("batch_no").distinct().join(
        facts.groupBy("batch_no").agg(F.max("order_date").alias("batch_max")), "batch_no", "left"
    )
    # The stored fact is a pseudo-batch that precedes every extract.
    stored_max = stored.agg(F.max("order_date").alias("batch_max")).select(
        F.lit(None).cast("int").alias("batch_no"), "batch_max"
    )
    # One row per batch plus one: a single-partition window is fine here.
    ordered = Window.orderBy(F.col("batch_no").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        per_batch.unionByName(stored_max)
        .withColumn("mark", F.coalesce(F.max("batch_max").over(ordered), default_mark()))
        .where(F.col("batch_no").isNotNull())
        .select("batch_no", "mark", "batch_max")
    )


def after_mark(mark: Column) -> Column:
    """The strict cut-off: order_date > mark (null dates never pass)."""
    return F.col("order_date") > mark


def drop_reason(mark: Column) -> Column:
    """Why the cut-off drops a row: 'undated', 'on_mark' or 'before_mark' (else null)."""
    d = F.col("order_date")
    return (
        F.when(d.isNull(), F.lit("undated"))
        .when(d == mark, F.lit("on_mark"))
        .when(d < mark, F.lit("before_mark"))
    )
