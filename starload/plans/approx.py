"""Approximate reports over the warehouse fact F, with their stated error bounds.

Distinct counts use HyperLogLog++ (approx_count_distinct) and quantiles use Spark's
mergeable quantile summaries (percentile_approx); both are partial aggregates, so a
hot month or category is summarised on every task before the shuffle.  Sampling is
hash-based: whether a row is kept depends only on its values and the seed, never on
partitioning or row order, so the same seed always gives the same sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.oracle_sql import REPLAY_CTE
from starload.plans.revenue import CATEGORY_TREE_CTE, F_SQL, dated, order_month, product_roots
from starload.plans.warehouse import warehouse_fact_of
from starload.schemas import FACT_COLUMNS
from starload.sources import Sources

# Relative standard deviation of the distinct-count sketch (the bound is 5%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error about 1/accuracy (the bound is 1% of n).
QUANTILE_ACCURACY = 10000
SAMPLE_BUCKETS = 1_000_000


def approx_distinct_customers_by_month_of(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        dated(fact)
        .groupBy(order_month().alias("order_month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


def approx_line_total_quantiles_of(
    fact: DataFrame, product_master: DataFrame, product_category: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    rows = fact.select("product_id", "total_amount").join(
        product_roots(product_master, product_category), "product_id", "left"
    )
    q = rows.groupBy("root_category_id").agg(
        F.percentile_approx("total_amount", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select(
        "root_category_id",
        F.col("q")[0].cast("decimal(19,4)").alias("p50"),
        F.col("q")[1].cast("decimal(19,4)").alias("p90"),
    )


def top_products_share_of(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least min_share of all order lines, with their line counts.

    The count per product is exact: products come from a bounded catalogue, so the
    per-product aggregate is small after map-side combining and needs no sketch.
    n is a scalar subquery over that same aggregate (one row per product), so it is
    computed by the executors and never gathers product rows into one task.
    """
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    n = counts.select(F.sum("lines")).scalar()
    return counts.where(F.col("lines") >= F.lit(min_share) * n).select(
        "product_id", F.col("lines").cast("double").alias("lines_estimate")
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability fraction, decided by a seeded hash of its values."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(SAMPLE_BUCKETS))
    return df.where(bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS))))


def sampled_monthly_revenue_of(fact: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    kept = bernoulli_sample(dated(fact).select(*FACT_COLUMNS), fraction, seed)
    return kept.groupBy(order_month().alias("order_month")).agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.sum("total_amount").cast("double") / F.lit(fraction)).alias("revenue_estimate"),
    )


# -- jobs -------------------------------------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++)."""
    return approx_distinct_customers_by_month_of(warehouse_fact_of(Sources(spark, sf_dir)))


def approx_line_total_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line totals per top-level category."""
    s = Sources(spark, sf_dir)
    return approx_line_total_quantiles_of(warehouse_fact_of(s), s.product_master, s.product_category)


def approx_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products holding at least one percent of all order lines."""
    return top_products_share_of(warehouse_fact_of(Sources(spark, sf_dir)))


def sampled_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly revenue estimated from a seeded one-percent sample of order lines."""
    return sampled_monthly_revenue_of(warehouse_fact_of(Sources(spark, sf_dir)))


# -- exact answers, for checking the estimates against ---------------------------

EXACT_CUSTOMERS_BY_MONTH_SQL = REPLAY_CTE + """
SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT customer_id) AS customers
FROM warehouse_fact WHERE order_date IS NOT NULL GROUP BY 1"""

LINE_TOTALS_BY_ROOT_SQL = F_SQL + CATEGORY_TREE_CTE + """
SELECT r.root_category_id, f.total_amount
FROM warehouse_fact f LEFT JOIN product_roots r ON r.product_id = f.product_id"""

# Products with at least one percent of the fact's lines, with their exact counts.
TOP_PRODUCT_SHARE_SQL = REPLAY_CTE + """,
counts AS (SELECT product_id, count(*) AS lines FROM warehouse_fact GROUP BY 1)
SELECT product_id, CAST(lines AS DOUBLE) AS lines_estimate FROM counts
WHERE lines >= 0.01 * (SELECT sum(lines) FROM counts)"""

EXACT_MONTHLY_LINES_SQL = REPLAY_CTE + """
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
       CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM warehouse_fact WHERE order_date IS NOT NULL GROUP BY 1"""
