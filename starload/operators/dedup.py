"""Whole-row duplicates.

The stored tables are bags without a key, so a duplicate is a row equal to another
in every column, nulls equal to nulls.  Removing them is a distinct aggregate: each
task combines its own copies first, so a row repeated a million times costs one
shuffled record per task, not a million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (null equal to null)."""
    return df.dropDuplicates()


def duplicate_copies(df: DataFrame) -> DataFrame:
    """Each row occurring two or more times, with copies = its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


# Copy numbers generated per task when a row's copies are numbered.
NUMBERING_CHUNK = 100_000


def number_duplicates(df: DataFrame, column: str = "copy_no", chunk: int = NUMBERING_CHUNK) -> DataFrame:
    """Every row of df once per copy, its copies numbered 1..n; copy_no > 1 marks the surplus.

    Copies are identical, so numbering them needs only their count: a partial
    aggregate counts each distinct row, and the numbers are generated back from the
    count.  A row with n copies is first split into ceil(n / chunk) ranges, which a
    shuffle spreads over tasks, so no task generates more than chunk numbers even
    when one row makes up a large part of the table.  A window partitioned by the
    whole row would put all of its copies in one task.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    ranges = counted.select(
        *cols,
        "_copies",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / F.lit(chunk)))).alias("_range"),
    )
    first = F.col("_range") * F.lit(chunk) + 1
    last = F.least(first + F.lit(chunk - 1), F.col("_copies"))
    return ranges.repartition(*cols, "_range").select(*cols, F.explode(F.sequence(first, last)).alias(column))
