"""The customer and product dimension rows.

Dimension rows keep the source text exactly: no trimming, case change or Unicode
normalisation, so 'Acme' and 'ACME' stay two rows.  A missing-value token becomes
null (and later fails the NOT NULL rule of the load).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from starload.functions import null_if_missing
from starload.sources import bind_columns


def customer_dim(customer_snapshot: DataFrame) -> DataFrame:
    """customer_id, company_name and sales_person of every customer-file row."""
    c = bind_columns(
        customer_snapshot,
        {"customer_id": "bigint", "company_name": "string", "sales_person": "string"},
        "customer_snapshot",
    )
    return c.select(
        "customer_id",
        null_if_missing("company_name").alias("company_name"),
        null_if_missing("sales_person").alias("sales_person"),
    )


def category_names(product_category: DataFrame) -> DataFrame:
    """product_category_id and its name, tokens as null; one row per category."""
    c = bind_columns(
        product_category,
        {"product_category_id": "bigint", "name": "string"},
        "product_category",
    )
    return c.select("product_category_id", null_if_missing("name").alias("product_category_name"))


def product_dim(product_master: DataFrame, product_category: DataFrame) -> DataFrame:
    """Every product row with the name of its category, null when none matches.

    Category ids are unique, so no product row is multiplied.  No broadcast is
    forced: the planner broadcasts the category list only while its measured size is
    under spark.sql.autoBroadcastJoinThreshold, and falls back to a shuffle join.
    """
    p = bind_columns(
        product_master,
        {"product_id": "bigint", "name": "string", "product_category_id": "bigint"},
        "product_master",
    )
    p = p.select("product_id", "product_category_id", null_if_missing("name").alias("product_name"))
    return p.join(category_names(product_category), "product_category_id", "left").select(
        "product_id", "product_category_id", "product_name", "product_category_name"
    )
