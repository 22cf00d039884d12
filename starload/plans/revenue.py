"""Revenue reports over the warehouse fact F.

Reports keyed by product or category first aggregate F per product (partial
aggregation on every task, one row per product afterwards) and only then join the
product and category lookups, so the large fact is never joined row by row and a hot
product costs one row per task.  Decimal sums stay exact: sums widen to
DECIMAL(38,4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.dims import category_names
from starload.operators import tree
from starload.plans.warehouse import warehouse_fact_of
from starload.plans.oracle_sql import REPLAY_CTE, text
from starload.sources import Sources, bind_columns

REVENUE = "decimal(38,4)"


def revenue_sum(col: str = "total_amount") -> Column:
    return F.sum(col).cast(REVENUE)


def order_month(col: str = "order_date") -> Column:
    return F.trunc(F.to_date(col), "month")


def dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def product_categories(product_master: DataFrame) -> DataFrame:
    """product_id -> product_category_id, one row per product (its copies agree)."""
    return bind_columns(
        product_master, {"product_id": "bigint", "product_category_id": "bigint"}, "product_master"
    ).dropDuplicates(["product_id"])


def product_roots(product_master: DataFrame, product_category: DataFrame) -> DataFrame:
    """product_id -> root_category_id (null when the category is unknown or cyclic)."""
    roots = tree.category_tree_paths(product_category).select(
        F.col("product_category_id"), "root_category_id"
    )
    return product_categories(product_master).join(roots, "product_category_id", "left").select(
        "product_id", "root_category_id"
    )


def per_product(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))


# -- reports over F -------------------------------------------------------------


def monthly_revenue_of(fact: DataFrame) -> DataFrame:
    return (
        dated(fact)
        .groupBy(order_month().alias("order_month"))
        .agg(
            revenue_sum().alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("sales_order_id").alias("orders"),
        )
    )


def revenue_by_category_of(fact: DataFrame, product_master: DataFrame, product_category: DataFrame) -> DataFrame:
    names = category_names(product_category)
    return (
        per_product(fact)
        .join(product_categories(product_master), "product_id", "left")
        .join(names, "product_category_id", "left")
        .groupBy("product_category_id", "product_category_name")
        .agg(revenue_sum("revenue").alias("revenue"), F.sum("lines").cast("bigint").alias("lines"))
    )


def revenue_by_parent_category_of(
    fact: DataFrame, product_master: DataFrame, product_category: DataFrame
) -> DataFrame:
    names = category_names(product_category).select(
        F.col("product_category_id").alias("root_category_id"), F.col("product_category_name").alias("root_name")
    )
    return (
        per_product(fact)
        .join(product_roots(product_master, product_category), "product_id", "left")
        .groupBy("root_category_id")
        .agg(revenue_sum("revenue").alias("revenue"), F.sum("lines").cast("bigint").alias("lines"))
        .join(names, "root_category_id", "left")
        .select("root_category_id", "root_name", "revenue", "lines")
    )


def revenue_by_customer_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id").agg(
        revenue_sum().alias("revenue"),
        F.countDistinct("sales_order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_products_by_revenue_of(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k products of greatest revenue; ties to the smaller product_id."""
    top = (
        fact.groupBy("product_id")
        .agg(revenue_sum().alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("product_id"))
        .limit(k)
    )
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("revenue"), F.asc("product_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "revenue")


def top_customers_per_year_of(fact: DataFrame, k: int = 5) -> DataFrame:
    """Per calendar year, the k customers of greatest revenue; ties to the smaller id.

    row_number() <= k is planned as a partial group limit before the shuffle, so each
    task sends at most k rows per year.
    """
    yearly = (
        dated(fact)
        .groupBy(F.year("order_date").alias("order_year"), "customer_id")
        .agg(revenue_sum().alias("revenue"))
    )
    w = Window.partitionBy("order_year").orderBy(F.desc("revenue"), F.asc("customer_id"))
    return (
        yearly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("order_year", F.col("rank").cast("int"), "customer_id", "revenue")
    )


def customer_order_summary_of(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("sales_order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        revenue_sum().alias("revenue"),
    )


def running_monthly_revenue_of(fact: DataFrame) -> DataFrame:
    monthly = dated(fact).groupBy(order_month().alias("order_month")).agg(revenue_sum().alias("revenue"))
    # One row per calendar month with sales: a single-partition window is fine.
    w = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("order_month", "revenue", F.sum("revenue").over(w).cast(REVENUE).alias("cumulative_revenue"))


def year_over_year_revenue_of(fact: DataFrame) -> DataFrame:
    yearly = dated(fact).groupBy(F.year("order_date").alias("order_year")).agg(revenue_sum().alias("revenue"))
    # One row per calendar year.
    w = Window.orderBy("order_year")
    prev_year = F.lag("order_year").over(w)
    prev_rev = F.lag("revenue").over(w)
    with_prev = yearly.select(
        "order_year",
        "revenue",
        F.when(prev_year == F.col("order_year") - 1, prev_rev).alias("previous_revenue"),
    )
    return with_prev.select(
        F.col("order_year").cast("int"),
        "revenue",
        "previous_revenue",
        F.when(
            F.col("previous_revenue").isNotNull() & (F.col("previous_revenue") != 0),
            F.col("revenue").cast("double") / F.col("previous_revenue").cast("double") - 1,
        ).alias("growth"),
    )


def average_order_value_by_month_of(fact: DataFrame) -> DataFrame:
    m = dated(fact).groupBy(order_month().alias("order_month")).agg(
        F.countDistinct("sales_order_id").alias("orders"), revenue_sum().alias("revenue")
    )
    return m.select(
        "order_month", "orders", "revenue", (F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value")
    )


def revenue_rollup_year_category_of(
    fact: DataFrame, product_master: DataFrame, product_category: DataFrame
) -> DataFrame:
    """Revenue by (year, root category), per year, and overall, in one rollup.

    grouping_id tells a subtotal's null from the null root of unknown categories.
    """
    per_year_product = (
        dated(fact)
        .groupBy(F.year("order_date").alias("order_year"), "product_id")
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    rolled = (
        per_year_product.join(product_roots(product_master, product_category), "product_id", "left")
        .rollup("order_year", "root_category_id")
        .agg(
            revenue_sum("revenue").alias("revenue"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.grouping_id().alias("gid"),
        )
    )
    level = F.when(F.col("gid") == 0, "year_root").when(F.col("gid") == 1, "year").otherwise("all")
    return rolled.select(
        level.alias("level"), F.col("order_year").cast("int"), "root_category_id", "revenue", "lines"
    )


def product_price_by_month_of(fact: DataFrame) -> DataFrame:
    return (
        dated(fact)
        .groupBy("product_id", order_month().alias("order_month"))
        .agg(
            F.min("unit_price").alias("min_unit_price"),
            F.max("unit_price").alias("max_unit_price"),
            # Exact decimal sum, one division in double: Spark's decimal avg keeps only 8 places.
            (F.sum("unit_price").cast("double") / F.count("unit_price")).alias("avg_unit_price"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def product_rank_in_category_of(fact: DataFrame, product_master: DataFrame) -> DataFrame:
    """Every sold product ranked by revenue within its category (rank: ties share).

    The window runs over one row per product, bounded by the product catalogue.
    """
    revenue = fact.groupBy("product_id").agg(revenue_sum().alias("revenue"))
    ranked = revenue.join(product_categories(product_master), "product_id", "left")
    w = Window.partitionBy("product_category_id").orderBy(F.desc("revenue"))
    return ranked.select(
        "product_category_id", "product_id", "revenue", F.rank().over(w).cast("int").alias("rank_in_category")
    )


# -- jobs -------------------------------------------------------------------------


def _fact(spark: SparkSession, sf_dir: str) -> tuple[Sources, DataFrame]:
    s = Sources(spark, sf_dir)
    return s, warehouse_fact_of(s)


def monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue, order lines and orders per calendar month."""
    return monthly_revenue_of(_fact(spark, sf_dir)[1])


def revenue_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and lines per product category, unknown categories included."""
    s, f = _fact(spark, sf_dir)
    return revenue_by_category_of(f, s.product_master, s.product_category)


def revenue_by_parent_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and lines per top-level category of the category tree."""
    s, f = _fact(spark, sf_dir)
    return revenue_by_parent_category_of(f, s.product_master, s.product_category)


def revenue_by_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue, orders and lines per customer."""
    return revenue_by_customer_of(_fact(spark, sf_dir)[1])


def top_products_by_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten products with the greatest revenue."""
    return top_products_by_revenue_of(_fact(spark, sf_dir)[1])


def top_customers_per_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five customers with the greatest revenue in each year."""
    return top_customers_per_year_of(_fact(spark, sf_dir)[1])


def customer_order_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer: first and last order date, orders, lines, revenue."""
    return customer_order_summary_of(_fact(spark, sf_dir)[1])


def running_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly revenue with its running total."""
    return running_monthly_revenue_of(_fact(spark, sf_dir)[1])


def year_over_year_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly revenue against the year before."""
    return year_over_year_revenue_of(_fact(spark, sf_dir)[1])


def average_order_value_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average revenue per order in each month."""
    return average_order_value_by_month_of(_fact(spark, sf_dir)[1])


def revenue_rollup_year_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue by year and top-level category with year subtotals and a total."""
    s, f = _fact(spark, sf_dir)
    return revenue_rollup_year_category_of(f, s.product_master, s.product_category)


def product_price_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lowest, highest and mean unit price per product and month."""
    return product_price_by_month_of(_fact(spark, sf_dir)[1])


def product_rank_in_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sold products ranked by revenue within their category."""
    s, f = _fact(spark, sf_dir)
    return product_rank_in_category_of(f, s.product_master)


def category_tree_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each category's root, depth and name path."""
    return tree.category_tree_paths(Sources(spark, sf_dir).product_category)


# -- reference SQL (DuckDB) ----------------------------------------------------------

# Category tree walked one link per step; chains longer than the table are cycles.
CATEGORY_TREE_CTE = f"""
cats AS (
    SELECT product_category_id AS id, parent_product_category_id AS parent,
           coalesce({text('name')}, '') AS name, {text('name')} AS raw_name
    FROM product_category
),
walk(id, top_id, up, path, depth, steps) AS (
    SELECT id, id, CASE WHEN parent IN (SELECT id FROM cats) THEN parent END, name, 0, 0 FROM cats
    UNION ALL
    SELECT w.id, c.id, CASE WHEN c.parent IN (SELECT id FROM cats) THEN c.parent END,
           c.name || ' > ' || w.path, w.depth + 1, w.steps + 1
    FROM walk w JOIN cats c ON c.id = w.up
    WHERE w.steps < (SELECT count(*) FROM cats)
),
tree AS (SELECT id AS product_category_id, top_id AS root_category_id, depth, path FROM walk WHERE up IS NULL),
products AS (SELECT DISTINCT product_id, product_category_id FROM product_master),
product_roots AS (
    SELECT p.product_id, t.root_category_id
    FROM products p LEFT JOIN tree t ON t.product_category_id = p.product_category_id
)"""

CATEGORY_TREE_PATHS_SQL = "WITH RECURSIVE" + CATEGORY_TREE_CTE + "\nSELECT * FROM tree"

F_SQL = REPLAY_CTE + ","

MONTHLY_REVENUE_SQL = REPLAY_CTE + """
SELECT date_trunc('month', order_date)::DATE AS order_month, CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue,
       count(*) AS lines, count(DISTINCT sales_order_id) AS orders
FROM warehouse_fact WHERE order_date IS NOT NULL GROUP BY 1"""

REVENUE_BY_CATEGORY_SQL = F_SQL + CATEGORY_TREE_CTE + f"""
SELECT p.product_category_id, {text('c.name')} AS product_category_name,
       CAST(sum(f.total_amount) AS DECIMAL(38,4)) AS revenue, count(*) AS lines
FROM warehouse_fact f LEFT JOIN products p ON p.product_id = f.product_id
LEFT JOIN product_category c ON c.product_category_id = p.product_category_id
GROUP BY 1, 2"""

REVENUE_BY_PARENT_CATEGORY_SQL = F_SQL + CATEGORY_TREE_CTE + f"""
SELECT r.root_category_id, {text('c.name')} AS root_name,
       CAST(sum(f.total_amount) AS DECIMAL(38,4)) AS revenue, count(*) AS lines
FROM warehouse_fact f LEFT JOIN product_roots r ON r.product_id = f.product_id
LEFT JOIN product_category c ON c.product_category_id = r.root_category_id
GROUP BY 1, 2"""

REVENUE_BY_CUSTOMER_SQL = REPLAY_CTE + """
SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT sales_order_id) AS orders, count(*) AS lines
FROM warehouse_fact GROUP BY 1"""

TOP_PRODUCTS_BY_REVENUE_SQL = REPLAY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue
FROM (SELECT product_id, CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue FROM warehouse_fact GROUP BY 1)
ORDER BY rank LIMIT 10"""

TOP_CUSTOMERS_PER_YEAR_SQL = REPLAY_CTE + """
SELECT order_year, rank, customer_id, revenue FROM (
    SELECT order_year, customer_id, revenue,
           CAST(row_number() OVER (PARTITION BY order_year ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank
    FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, customer_id,
                 CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue
          FROM warehouse_fact WHERE order_date IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5"""

CUSTOMER_ORDER_SUMMARY_SQL = REPLAY_CTE + """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT sales_order_id) AS orders, count(*) AS lines,
       CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue
FROM warehouse_fact GROUP BY 1"""

RUNNING_MONTHLY_REVENUE_SQL = REPLAY_CTE + """
SELECT order_month, revenue,
       CAST(sum(revenue) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,4)) AS cumulative_revenue
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month,
             CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue
      FROM warehouse_fact WHERE order_date IS NOT NULL GROUP BY 1)"""

YEAR_OVER_YEAR_REVENUE_SQL = REPLAY_CTE + """,
yearly AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue
           FROM warehouse_fact WHERE order_date IS NOT NULL GROUP BY 1)
SELECT y.order_year, y.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(y.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM yearly y LEFT JOIN yearly p ON p.order_year = y.order_year - 1"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = REPLAY_CTE + """
SELECT order_month, orders, revenue, CAST(revenue AS DOUBLE) / orders AS avg_order_value
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT sales_order_id) AS orders,
             CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue
      FROM warehouse_fact WHERE order_date IS NOT NULL GROUP BY 1)"""

REVENUE_ROLLUP_YEAR_CATEGORY_SQL = F_SQL + CATEGORY_TREE_CTE + """,
rows_with_root AS (
    SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, r.root_category_id, f.total_amount
    FROM warehouse_fact f LEFT JOIN product_roots r ON r.product_id = f.product_id
    WHERE f.order_date IS NOT NULL
)
SELECT 'year_root' AS level, order_year, root_category_id,
       CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue, count(*) AS lines
FROM rows_with_root GROUP BY order_year, root_category_id
UNION ALL
SELECT 'year', order_year, NULL, CAST(sum(total_amount) AS DECIMAL(38,4)), count(*)
FROM rows_with_root GROUP BY order_year
UNION ALL
SELECT 'all', NULL, NULL, CAST(sum(total_amount) AS DECIMAL(38,4)), count(*) FROM rows_with_root"""

PRODUCT_PRICE_BY_MONTH_SQL = REPLAY_CTE + """
SELECT product_id, date_trunc('month', order_date)::DATE AS order_month,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       avg(CAST(unit_price AS DOUBLE)) AS avg_unit_price, count(*) AS lines
FROM warehouse_fact WHERE order_date IS NOT NULL GROUP BY 1, 2"""

PRODUCT_RANK_IN_CATEGORY_SQL = REPLAY_CTE + """,
products AS (SELECT DISTINCT product_id, product_category_id FROM product_master),
revenue AS (SELECT product_id, CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue FROM warehouse_fact GROUP BY 1)
SELECT p.product_category_id, r.product_id, r.revenue,
       CAST(rank() OVER (PARTITION BY p.product_category_id ORDER BY r.revenue DESC) AS INTEGER) AS rank_in_category
FROM revenue r LEFT JOIN products p ON p.product_id = r.product_id"""
