"""Exporting the warehouse fact as a folder partitioned by order year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.warehouse import warehouse_fact_of
from starload.schemas import FACT_COLUMNS
from starload.session import scratch_folder
from starload.sinks.files import read_partitioned, write_partitioned
from starload.sources import Sources

PARTITIONS = ["order_year", "order_month"]


def with_order_partitions(fact: DataFrame) -> DataFrame:
    """order_year and order_month (1-12) of order_date; both null when undated."""
    return fact.withColumns(
        {"order_year": F.year("order_date").cast("int"), "order_month": F.month("order_date").cast("int")}
    )


def export_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write fact partitioned by order year and month; return the rows read back."""
    write_partitioned(with_order_partitions(fact), path, PARTITIONS)
    back = read_partitioned(fact.sparkSession, path)
    return back.select(*FACT_COLUMNS, *[F.col(c).cast("int").alias(c) for c in PARTITIONS])


def fact_partition_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The warehouse fact written by month partition and read back."""
    return export_fact(warehouse_fact_of(Sources(spark, sf_dir)), scratch_folder(spark, "fact-export"))
