"""The row before or after each row on its key's timeline, for keys with very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, key: str, moment: str, values: list[str], name: str, later: bool = False) -> DataFrame:
    """df with a struct of the values of the key's previous row by `moment`, or of the next one if `later`.

    The struct is null where there is no such row.  Moments are distinct within a key; a
    null one comes first.  A timeline is cut into months, so one key's rows are sorted in
    many tasks; only one row for each key and month is needed to look across the cuts.
    """
    order = (lambda c: F.col(c).desc_nulls_last()) if later else (lambda c: F.col(c).asc_nulls_first())
    outermost = F.min_by if later else F.max_by
    months = df.withColumn("_month", F.trunc(F.to_date(moment), "month"))
    edges = months.groupBy(key, "_month").agg(outermost(F.struct(*values), F.struct(moment)).alias("_edge"))
    edges = edges.withColumn("_edge", F.lag("_edge").over(Window.partitionBy(key).orderBy(order("_month"))))
    undated = F.lit("0001-01-01").cast("date")
    filled = lambda frame: frame.withColumn("_month", F.coalesce("_month", undated))
    within = Window.partitionBy(key, "_month").orderBy(order(moment))
    return (
        filled(months)
        .join(filled(edges), [key, "_month"])
        .withColumn(name, F.coalesce(F.lag(F.struct(*values)).over(within), F.col("_edge")))
        .select(*df.columns, name)
    )
