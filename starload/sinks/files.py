"""Partitioned Parquet folders.

Writes use dynamic partition overwrite: a rerun replaces exactly the partitions it
writes and leaves the others, so no row is ever stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def write_partitioned(df: DataFrame, path: str, partition_columns: list[str]) -> None:
    """Write df under path, one folder per partition value; reruns replace partitions.

    The rebalance hint shuffles rows by their partition values and lets adaptive
    execution cut each value's rows into tasks of the advisory partition size
    (spark.sql.adaptive.advisoryPartitionSizeInBytes), merging small values and
    splitting large ones.  A month holding a third of all rows is then written by
    as many tasks as its size needs, and every file stays near the advisory size.
    """
    (
        df.hint("rebalance", *partition_columns)
        .sortWithinPartitions(*partition_columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
