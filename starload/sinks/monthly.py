"""The order-line fact stored by order month, with a log of its loads.

A load rewrites only the months that it adds rows to.  The new content of those months is
written to a new folder; then each month's partition is pointed to its part of it, so a
month has all its old or all its new rows at any time.  At the end the log gets one row for
each month, with the greatest order date stored so far.  That log is the record from which
the next load takes its mark: the fact itself is not scanned for it.

A load that was stopped isn't in the log.  It is run again with the same mark, and rows that
it had already brought in are removed as repeated ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.constraints import enforce_constraints
from starload.operators.marks import DEFAULT_MARK, after_mark
from starload.schemas import FACT_COLUMNS, SALES_ORDER
from starload.session import scratch_folder

UNDATED = "undated"
# Batch number under which rows stored before the first extract are logged.
BEFORE_EXTRACTS = -1
LOG = "batch_no int, order_month date, appended bigint, removed bigint, stored bigint, mark timestamp_ntz"


def month_name(date: str = "order_date") -> Column:
    """The partition of a row: its order month such as 2021-06, or 'undated'."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))


class MonthlyFact:
    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.fact = f"{database}.monthly_sales_order"
        self.log = f"{database}.monthly_sales_order_loads"

    def create(self) -> None:
        """Create the fact and its log unless they exist."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.fact} ({SALES_ORDER.ddl()}, month string) USING parquet PARTITIONED BY (month)")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.log} ({LOG}) USING parquet")

    def rows(self) -> DataFrame:
        return self.spark.table(self.fact).select(*FACT_COLUMNS)

    def loads(self) -> DataFrame:
        """One row per batch and month that it added rows to."""
        return self.spark.table(self.log)

    def mark_before(self, batch: int) -> str:
        """The greatest order date stored by earlier batches, 1900-01-01 if there is none."""
        mark = self.loads().where(F.col("batch_no") < batch).agg(F.max("mark")).first()[0]
        return str(mark) if mark is not None else DEFAULT_MARK

    def load(self, facts: DataFrame, batch: int, cut: bool = True) -> None:
        """Add a batch's rows, if `cut` only those dated strictly after the mark, then remove repeated rows.

        Does nothing for a batch that the log already has, or that has no rows to add.
        """
        if not self.loads().where(F.col("batch_no") == batch).isEmpty():
            return
        mark = self.mark_before(batch)
        if cut:
            facts = facts.where(after_mark(F.lit(mark).cast("timestamp_ntz")))
        folder = scratch_folder(self.spark, "monthly")
        enforce_constraints(facts, SALES_ORDER).write.parquet(f"{folder}/added")
        added = self.spark.read.parquet(f"{folder}/added").withColumn("month", month_name())
        # One row per month reaches the driver.
        appended = {r["month"]: r for r in added.groupBy("month").agg(F.count("*").alias("n"), F.max("order_date").alias("last")).collect()}
        if not appended:
            return
        before = self.spark.table(self.fact).where(F.col("month").isin(*appended))
        held = {r["month"]: r["count"] for r in before.groupBy("month").count().collect()}
        merged = before.unionByName(added).distinct().hint("rebalance", "month")
        merged.write.partitionBy("month").parquet(f"{folder}/months")
        stored = {r["month"]: r["count"] for r in self.spark.read.parquet(f"{folder}/months").groupBy("month").count().collect()}
        for month in sorted(appended):
            self.put_month(month, f"{folder}/months/month={month}")
        mark = max([mark, *(str(r["last"]) for r in appended.values() if r["last"] is not None)])
        log = [
            (batch, None if m == UNDATED else f"{m}-01", r["n"], held.get(m, 0) + r["n"] - stored[m], stored[m], mark)
            for m, r in appended.items()
        ]
        frame = self.spark.createDataFrame(log, "batch_no int, order_month string, appended long, removed long, stored long, mark string")
        typed = frame.withColumns({"order_month": F.to_date("order_month"), "mark": F.col("mark").cast("timestamp_ntz")})
        typed.coalesce(1).write.mode("append").format("parquet").saveAsTable(self.log)

    def put_month(self, month: str, folder: str) -> None:
        """Point one month's partition to a folder with its rows."""
        self.spark.sql(f"ALTER TABLE {self.fact} ADD IF NOT EXISTS PARTITION (month = '{month}') LOCATION '{folder}'")
        self.spark.sql(f"ALTER TABLE {self.fact} PARTITION (month = '{month}') SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.fact)
