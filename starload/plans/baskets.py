"""Products bought together: pairs of products counted by the orders holding both.

An order is one sales_order_id with all its warehouse-fact rows.  A pair can only
reach the support threshold if each of its products lies in at least that many
orders (the Apriori property), so rare products are removed before any pair is
formed, and orders left with fewer than two products drop out.  Pairs are then
formed by joining each order's distinct products to themselves and counted with a
map-side partial aggregate, so a popular pair is summed on every task before the
shuffle.

A pair is an output of its own, so every pair inside an order has to be visited once;
what must not happen is that one huge order lands in one task.  An order holding
more than SPLIT_PRODUCTS distinct products is therefore split: its products are
hashed into s = ceil(products / SPLIT_PRODUCTS) slices, and the self-join runs on
(order, slice of the left product, slice of the right product).  Each left row is
sent to the s keys of its slice and each right row to the s keys of its own, so every
pair of the order meets under exactly one key and no key holds more than about
SPLIT_PRODUCTS products a side.  Ordinary orders have s = 1 and join on the order
alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.oracle_sql import REPLAY_CTE
from starload.plans.warehouse import warehouse_fact_of
from starload.sources import Sources

# Orders a pair must occur in to be reported.
MIN_ORDERS = 3
# Distinct products of one order above which the order's self-join is split.
SPLIT_PRODUCTS = 2000


def order_products(fact: DataFrame) -> DataFrame:
    """Each (sales_order_id, product_id) once."""
    return fact.where(F.col("product_id").isNotNull()).select("sales_order_id", "product_id").distinct()


def sliced(baskets: DataFrame, own: str, other: str, side: str) -> DataFrame:
    """One side of the split self-join: each row under every key its slice meets."""
    s = F.col("slices")
    return (
        baskets.withColumn(own, F.pmod(F.xxhash64("product_id"), s).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), s - 1)))
        .select("sales_order_id", "slice_a", "slice_b", F.col("product_id").alias(side))
    )


def product_pairs_of(fact: DataFrame, min_orders: int = MIN_ORDERS, split_products: int = SPLIT_PRODUCTS) -> DataFrame:
    baskets = order_products(fact)
    frequent = (
        baskets.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
        .select("product_id")
    )
    kept = baskets.join(frequent, "product_id", "left_semi")
    sizes = (
        kept.groupBy("sales_order_id")
        .agg(F.count(F.lit(1)).alias("products"))
        .where(F.col("products") >= 2)
        .select("sales_order_id", F.ceil(F.col("products") / F.lit(split_products)).cast("int").alias("slices"))
    )
    kept = kept.join(sizes, "sales_order_id")
    a = sliced(kept, "slice_a", "slice_b", "product_a")
    b = sliced(kept, "slice_b", "slice_a", "product_b")
    return (
        a.join(b, ["sales_order_id", "slice_a", "slice_b"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def product_pairs_in_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of products found together in at least three orders, with the order count."""
    return product_pairs_of(warehouse_fact_of(Sources(spark, sf_dir)))


PRODUCT_PAIRS_IN_ORDERS_SQL = (
    REPLAY_CTE
    + f""",
baskets AS (SELECT DISTINCT sales_order_id, product_id FROM warehouse_fact WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM baskets a JOIN baskets b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= {MIN_ORDERS}"""
)
