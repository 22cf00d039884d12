"""Delivering the fact to an external relational database over JDBC.

The write is Spark's JDBC writer: every partition opens its own connection and
inserts in batches, so the load is spread over the executors while the number of
open connections stays at most max_connections.  A shuffle before the write keeps the
stages that compute the rows as wide as they are.  An
append to a missing table makes Spark create it first; createTableColumnTypes
gives it the target types (exact decimals, a small integer quantity, a timestamp
without zone) instead of the ones Spark would guess, and a table that already
exists keeps its rows and its definition.

Spark commits each partition on its own, so a failed append can leave part of the
rows in the table; the write then raises and the caller sees the failure.

Reading back is partitioned on sales_order_id between its smallest and largest
stored value, so the read is spread over executors too.  The high-water mark is a
MAX query that runs in the database: only its one row travels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.constraints import enforce_constraints
from starload.schemas import SALES_ORDER, TargetTable

# Column types of the external fact table, in the database's SQL.
FACT_COLUMN_TYPES = (
    "sales_order_id BIGINT, order_date TIMESTAMP, customer_id BIGINT, product_id BIGINT, "
    "unit_price DECIMAL(19,4), order_qty SMALLINT, tax_amt DECIMAL(19,4), total_amount DECIMAL(19,4)"
)


@dataclass(frozen=True)
class Connection:
    """Where the database is and how to log in; options are passed to Spark as given."""

    url: str
    options: dict[str, str]

    def reader(self, spark: SparkSession):
        return spark.read.format("jdbc").option("url", self.url).options(**self.options)


def append_to_database(
    rows: DataFrame,
    conn: Connection,
    table: str,
    target: TargetTable = SALES_ORDER,
    column_types: str = FACT_COLUMN_TYPES,
    max_connections: int = 32,
    batch_size: int = 10_000,
) -> None:
    """Create the table if absent, then append every row, checked against the target's rules."""
    checked = enforce_constraints(rows, target)
    (
        checked.repartition(max_connections)
        .write.format("jdbc")
        .mode("append")
        .option("url", conn.url)
        .options(**conn.options)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("createTableColumnTypes", column_types)
        .save()
    )


def read_back(spark: SparkSession, conn: Connection, table: str, partitions: int = 32) -> DataFrame:
    """The table's rows in the target's column types, read in sales_order_id ranges."""
    bounds = (
        conn.reader(spark)
        .option("query", f"SELECT MIN(sales_order_id) AS lo, MAX(sales_order_id) AS hi FROM {table}")
        .load()
        .first()
    )
    reader = conn.reader(spark).option("dbtable", table).option("preferTimestampNTZ", "true")
    if bounds is not None and bounds["lo"] is not None:
        reader = (
            reader.option("partitionColumn", "sales_order_id")
            .option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(partitions))
        )
    stored = reader.load()
    return stored.select(*[F.col(f.name).cast(f.dtype).alias(f.name) for f in SALES_ORDER.fields])


def database_mark(spark: SparkSession, conn: Connection, table: str) -> DataFrame:
    """The greatest order_date, computed by the database."""
    return (
        conn.reader(spark)
        .option("query", f"SELECT MAX(order_date) AS mark FROM {table}")
        .option("preferTimestampNTZ", "true")
        .load()
        .select(F.col("mark").cast("timestamp_ntz").alias("mark"))
    )


def deliver_fact(rows: DataFrame, conn: Connection, table: str) -> tuple[DataFrame, DataFrame]:
    """Append the fact to the external table; return the rows and the mark read back."""
    spark = rows.sparkSession
    append_to_database(rows, conn, table)
    return read_back(spark, conn, table), database_mark(spark, conn, table)
