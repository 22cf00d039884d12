"""Stored tables in the Spark catalog, as Parquet.

Creating, appending and replacing are plain catalog operations.  New content for a table
is written to a new folder first; one change of the table's location then puts it in
place.  A stop at any point leaves the table with its complete old or its complete new
rows.  Folders that a table no longer uses stay until they are cleaned up outside.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starload.operators.constraints import enforce_constraints
from starload.schemas import TargetTable


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the qualified table name exists in the catalog."""
    return spark.catalog.tableExists(name)


def create_table_if_absent(spark: SparkSession, name: str, target: TargetTable) -> bool:
    """Create the table empty with the target schema unless it exists; True if created.

    An existing table is neither altered nor checked against the schema.
    """
    if table_exists(spark, name):
        return False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({target.ddl()}) USING parquet")
    return True


def append_rows(df: DataFrame, name: str, target: TargetTable) -> None:
    """Append df to the table, binding columns by name and checking every rule.

    One write job: a NOT NULL, length, range or parse violation fails it before its
    commit, so the table keeps exactly its earlier rows.
    """
    enforce_constraints(df, target).write.mode("append").format("parquet").saveAsTable(name)


def write_beside(spark: SparkSession, name: str, rows: DataFrame) -> str:
    """Write rows to a new folder beside the table's own; the table itself keeps its rows."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    parent = described.first()["data_type"].rstrip("/").rpartition("/")[0]
    folder = f"{parent}/{name.rpartition('.')[2]}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    return folder


def _replace(spark: SparkSession, name: str, rows: DataFrame) -> int:
    """Write rows to a new folder and point the table to it; returns how many were written."""
    folder = write_beside(spark, name, rows)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return spark.table(name).count()


def replace_with_distinct(spark: SparkSession, name: str) -> int:
    """Replace a stored table by its distinct rows; returns the number of rows removed."""
    table = spark.table(name)
    return table.count() - _replace(spark, name, table.distinct())


def replace_rows(spark: SparkSession, name: str, rows: DataFrame, target: TargetTable) -> None:
    """Replace a stored table's content by rows (which may read the table itself)."""
    _replace(spark, name, enforce_constraints(rows, target))


def put_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Make rows the table's content, creating the table with their schema if absent."""
    if table_exists(spark, name):
        _replace(spark, name, rows)
    else:
        rows.write.format("parquet").saveAsTable(name)
