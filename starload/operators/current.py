"""Latest record per key, chosen by an aggregate rather than a sort.

max(struct(date, tie-breakers...)) picks the newest row of each key with partial
aggregation on every task, so a customer with millions of records costs one
shuffled row per task.  Struct comparison puts nulls lowest, so an undated record
loses to any dated one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import parse_timestamp
from starload.sources import bind_columns


def customer_current_view(customer_snapshot: DataFrame) -> DataFrame:
    """One row per customer_id: its record with the greatest modified_date.

    Ties go to the greatest company_name, then sales_person, in byte order.
    """
    c = bind_columns(
        customer_snapshot,
        {"customer_id": "bigint", "company_name": "string", "sales_person": "string", "modified_date": "string"},
        "customer_snapshot",
    )
    latest = c.groupBy("customer_id").agg(
        F.max(
            F.struct(
                parse_timestamp("modified_date", "customer_snapshot.modified_date").alias("modified_date"),
                F.col("company_name"),
                F.col("sales_person"),
            )
        ).alias("r")
    )
    return latest.select("customer_id", "r.company_name", "r.sales_person", "r.modified_date")
