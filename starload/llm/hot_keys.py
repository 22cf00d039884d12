"""Joining rows to figures about their key when very many rows may share one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more than one in so many rows are joined by broadcast; there can be no more such keys than this.
SHARES = 1000


def join_counted(rows: DataFrame, counted: DataFrame, key: str) -> DataFrame:
    """rows with the columns of `counted`, which has every key once and, as n, the number of rows with it.

    The few keys that hold many rows each are joined where their rows lie.  Those rows
    then spread over all tasks of the join that the other keys need.  `counted` is read
    three times, so it should be stored.  It may have as many keys as there are rows, so only
    the frequent ones are broadcast.  Rows without a key are left out.
    """
    figures = [c for c in counted.columns if c not in (key, "n")]
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = counted.where(F.col("n") * SHARES > total)
    found = F.struct(*figures)
    hot = frequent.select(F.col(key), found.alias("_hot"))
    spread = F.when(F.col("_hot").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 30)))
    placed = rows.join(F.broadcast(hot), key, "left").withColumn("_spread", spread)
    others = counted.select(key, F.lit(0).cast("long").alias("_spread"), found.alias("_other"))
    joined = placed.join(others.hint("merge"), [key, "_spread"], "left").withColumn("_found", F.coalesce("_hot", "_other"))
    return joined.where("_found IS NOT NULL").select(*rows.columns, *(F.col(f"_found.{c}").alias(c) for c in figures))
