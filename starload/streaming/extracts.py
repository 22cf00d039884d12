"""Loading extracts as they arrive, with Structured Streaming.

Each extract lands as Parquet files under two folders partitioned by batch number:
`<header_folder>/batch_no=<b>/` for order headers and `<detail_folder>/batch_no=<b>/`
for order lines, in any order.  A file stream over each folder notices new files; Spark's checkpoint records which files every micro-batch took, so a stopped
job resumes after the last committed micro-batch and never takes a file twice.

Headers and lines are joined only within one extract.  A stream-stream join would
have to keep every header and line ever seen in its state store, since a repeat or
a late line has no time bound; instead each micro-batch of the two streams names
the extracts that have new headers or lines, and those extracts are read back from their landed
partitions (partition-pruned on batch_no) and processed in batch_no order.  Every
write replaces exactly the partition of the extract it processes (dynamic partition
overwrite), so a micro-batch that is run again after a failure rewrites the same
rows instead of adding them twice.

Only the batch numbers of a micro-batch reach the driver: one small list per
micro-batch, bounded by the number of extracts, plus one mark value per extract.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.operators.fact import batch_facts
from starload.operators.marks import DEFAULT_MARK, after_mark, drop_reason
from starload.plans.warehouse import stored_fact
from starload.schemas import FACT_COLUMNS, ORDER_DETAIL, ORDER_HEADER, SALES_ORDER

HEADER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in ORDER_HEADER.items())
DETAIL_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in ORDER_DETAIL.items())

# Columns of the cut table: every FACT(b) row with the mark it was cut at and, when
# the cut-off dropped it, the reason.  Rows with a null reason were appended.
CUT_COLUMNS = ["batch_no", "mark", *FACT_COLUMNS, "reason"]
BATCH_MAX_SCHEMA = "batch_no int, mark timestamp_ntz, batch_max timestamp_ntz"
CUT_SCHEMA = ", ".join(
    ["batch_no int", "mark timestamp_ntz", *[f"{f.name} {f.dtype}" for f in SALES_ORDER.fields], "reason string"]
)

# State store providers: the built-in default keeps state on the JVM heap; RocksDB
# keeps it on executor disk, which a set of every distinct row seen needs.
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HEAP_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def extract_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A file stream of one landed extract table; batch_no comes from the folder names."""
    return spark.readStream.schema(schema).parquet(folder)


def landed(spark: SparkSession, folder: str, schema: str, batch: int) -> DataFrame:
    """The landed rows of one extract, read from its batch_no partition only."""
    return spark.read.schema(schema).parquet(folder).where(F.col("batch_no") == F.lit(batch))


def arrivals(job: IncrementalLoadStream | DailyRevenueStream) -> DataFrame:
    """The batch numbers of new rows in either folder, so that lines may land after their headers."""
    headers = extract_stream(job.spark, job.header_folder, job.header_schema).select("batch_no")
    return headers.unionByName(extract_stream(job.spark, job.detail_folder, job.detail_schema).select("batch_no"))


def arrived_batches(micro: DataFrame) -> list[int]:
    """Batch numbers present in a micro-batch, ascending (one row per extract)."""
    return sorted(int(r[0]) for r in micro.select("batch_no").distinct().collect() if r[0] is not None)


def overwrite_partition(df: DataFrame, folder: str) -> None:
    """Write df under folder partitioned by batch_no, replacing only its batches."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_no")
        .parquet(folder)
    )


def _run(
    source: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# -- incremental load with a running mark ------------------------------------------


class IncrementalLoadStream:
    """The incremental load as a stream, with a side table of the rows it drops.

    The stored fact S is the given base table plus every appended row.  Batch 0 is
    appended whole; a later batch b appends its FACT(b) rows dated strictly after the
    mark, the greatest non-null order date in S just before b (1900-01-01 when S has
    none).  Each extract is cut once into `<output>/cut/batch_no=<b>/`: every FACT(b)
    row with its mark and, for rows not appended, the reason ('undated', 'on_mark' or
    'before_mark').  The appended rows and the dropped-row audit are two filters of
    that one table, so headers and lines are joined once per extract.
    """

    def __init__(
        self,
        spark: SparkSession,
        stored: DataFrame,
        header_folder: str,
        detail_folder: str,
        output: str,
        header_schema: str = HEADER_SCHEMA,
        detail_schema: str = DETAIL_SCHEMA,
    ):
        self.spark = spark
        self.stored = stored_fact(stored)
        self.header_folder = header_folder
        self.detail_folder = detail_folder
        self.output = output.rstrip("/")
        self.header_schema = header_schema
        self.detail_schema = detail_schema
        self._stored_max: str | None = None

    @property
    def cut_folder(self) -> str:
        return f"{self.output}/cut"

    @property
    def marks_folder(self) -> str:
        return f"{self.output}/marks"

    @property
    def checkpoint(self) -> str:
        return f"{self.output}/_checkpoint"

    def cut(self) -> DataFrame:
        """Every processed FACT(b) row with batch_no, mark and reason."""
        return self.spark.read.schema(CUT_SCHEMA).parquet(self.cut_folder).select(*CUT_COLUMNS)

    def _batch_maxima(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(BATCH_MAX_SCHEMA).parquet(self.marks_folder)
        except AnalysisException as missing:
            # The folder does not exist until the first extract appends a dated row.
            if missing.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def mark_before(self, batch: int) -> str:
        """Greatest non-null order date in S just before batch (one value to the driver).

        S's dates are the base table's maximum, computed once, and the greatest
        appended date of each earlier extract, kept one row per extract in the marks
        table, so no extract's rows are read again to find a later mark.
        """
        if self._stored_max is None:
            value = self.stored.agg(F.max("order_date")).first()[0]
            self._stored_max = str(value) if value is not None else DEFAULT_MARK
        mark = self._stored_max
        maxima = self._batch_maxima()
        if maxima is not None:
            value = maxima.where(F.col("batch_no") < F.lit(batch)).agg(F.max("batch_max")).first()[0]
            if value is not None and str(value) > mark:
                mark = str(value)
        return mark

    def process(self, batch: int) -> None:
        """Cut one extract at its mark; record its greatest appended date."""
        header = landed(self.spark, self.header_folder, self.header_schema, batch)
        detail = landed(self.spark, self.detail_folder, self.detail_schema, batch)
        mark = F.lit(self.mark_before(batch)).cast("timestamp_ntz")
        facts = batch_facts(header, detail, [batch])
        if batch == 0:
            reason = F.lit(None).cast("string")
        else:
            reason = F.when(~F.coalesce(after_mark(mark), F.lit(False)), drop_reason(mark))
        overwrite_partition(
            facts.select(F.col("batch_no"), mark.alias("mark"), *FACT_COLUMNS, reason.alias("reason")),
            self.cut_folder,
        )
        appended = self.cut().where((F.col("batch_no") == F.lit(batch)) & F.col("reason").isNull())
        overwrite_partition(
            appended.agg(mark.alias("mark"), F.max("order_date").alias("batch_max")).withColumn("batch_no", F.lit(batch)),
            self.marks_folder,
        )

    def handle(self, micro: DataFrame, _batch_id: int) -> None:
        """Cuts the extracts that have new files, and again each later one whose mark has moved since."""
        arrived = arrived_batches(micro)
        maxima = self._batch_maxima() if arrived else None
        cut_at = {r["batch_no"]: str(r["mark"]) for r in maxima.collect()} if maxima is not None else {}
        for batch in sorted({*arrived, *(b for b in cut_at if b > arrived[0])}):
            if batch in arrived or cut_at[batch] != self.mark_before(batch):
                self.process(batch)

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        source = arrivals(self)
        return _run(source, self.handle, self.checkpoint, available_now, processing_time)

    def stored_after(self) -> DataFrame:
        """S after the last processed extract, as a bag: base rows plus appended rows."""
        appended = self.cut().where(F.col("reason").isNull()).select(*FACT_COLUMNS)
        return self.stored.unionByName(appended)

    def dropped(self) -> DataFrame:
        """Rows of extracts 1 onwards that the mark dropped, with batch, mark and reason."""
        return self.cut().where(F.col("reason").isNotNull() & (F.col("batch_no") >= 1))


# -- revenue per order day -----------------------------------------------------------

DAY_STATE_SCHEMA = "batch_no int, order_day date, revenue decimal(38,4), lines bigint"


class DailyRevenueStream:
    """Revenue and line count per order day over every extract, no cut-off applied.

    The aggregation state is one row per (extract, day) in `<output>/days/`: each
    arriving extract's FACT(b) rows are summed per order day and the extract's
    partition is replaced, so the state survives restarts and a re-run micro-batch
    never counts twice.  A late or re-sent row simply lands in its own day of its own
    extract.  The daily totals sum that state over extracts; it holds one row per day
    per extract, so it stays small however large the extracts grow.
    """

    def __init__(
        self,
        spark: SparkSession,
        header_folder: str,
        detail_folder: str,
        output: str,
        header_schema: str = HEADER_SCHEMA,
        detail_schema: str = DETAIL_SCHEMA,
    ):
        self.spark = spark
        self.header_folder = header_folder
        self.detail_folder = detail_folder
        self.output = output.rstrip("/")
        self.header_schema = header_schema
        self.detail_schema = detail_schema

    @property
    def state_folder(self) -> str:
        return f"{self.output}/days"

    @property
    def checkpoint(self) -> str:
        return f"{self.output}/_checkpoint"

    def process(self, batch: int) -> None:
        header = landed(self.spark, self.header_folder, self.header_schema, batch)
        detail = landed(self.spark, self.detail_folder, self.detail_schema, batch)
        per_day = (
            batch_facts(header, detail, [batch])
            .where(F.col("order_date").isNotNull())
            .groupBy("batch_no", F.to_date("order_date").alias("order_day"))
            .agg(
                F.sum("total_amount").cast("decimal(38,4)").alias("revenue"),
                F.count(F.lit(1)).alias("lines"),
            )
        )
        overwrite_partition(per_day, self.state_folder)

    def handle(self, micro: DataFrame, _batch_id: int) -> None:
        for batch in arrived_batches(micro):
            self.process(batch)

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        source = arrivals(self)
        return _run(source, self.handle, self.checkpoint, available_now, processing_time)

    def totals(self) -> DataFrame:
        return (
            self.spark.read.schema(DAY_STATE_SCHEMA).parquet(self.state_folder)
            .groupBy("order_day")
            .agg(
                F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
                F.sum("lines").cast("bigint").alias("lines"),
            )
        )


# -- exact repeated order lines --------------------------------------------------------


def distinct_line_stream(lines: DataFrame) -> DataFrame:
    """Streaming order lines with exact repeats removed, all columns compared.

    No watermark: a repeat is dropped however late it arrives, so the state holds
    every distinct row seen.  The state is partitioned by a hash of the row across
    the shuffle partitions, so it spreads over all executors.
    """
    return lines.dropDuplicates()


def start_line_dedup(
    spark: SparkSession,
    detail_folder: str,
    output: str,
    detail_schema: str = DETAIL_SCHEMA,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write each distinct order line once to `<output>/lines` with a file sink.

    The file sink commits each micro-batch in its own log, so readers of the folder
    see every committed row exactly once, even after a restart.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, HEAP_PROVIDER) == HEAP_PROVIDER:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    output = output.rstrip("/")
    lines = extract_stream(spark, detail_folder, detail_schema).select(*ORDER_DETAIL)
    writer = (
        distinct_line_stream(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{output}/lines")
        .option("checkpointLocation", f"{output}/_checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def distinct_lines(spark: SparkSession, output: str, detail_schema: str = DETAIL_SCHEMA) -> DataFrame:
    return spark.read.schema(detail_schema).parquet(f"{output.rstrip('/')}/lines").select(*ORDER_DETAIL)
