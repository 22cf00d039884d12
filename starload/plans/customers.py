"""Customer reports: current records, activity, cohorts and sales-person portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators import current
from starload.plans.oracle_sql import REPLAY_CTE, text, ts
from starload.plans.revenue import REVENUE, dated, revenue_sum
from starload.plans.warehouse import warehouse_fact_of
from starload.sources import Sources


def customers_without_orders_of(fact: DataFrame, customer_snapshot: DataFrame) -> DataFrame:
    view = current.customer_current_view(customer_snapshot)
    ordered = fact.select("customer_id").distinct()
    return view.join(ordered, "customer_id", "left_anti").select("customer_id", "company_name", "sales_person")


def revenue_by_sales_person_of(fact: DataFrame, customer_snapshot: DataFrame) -> DataFrame:
    """Revenue per current sales person; customers missing from the file get null."""
    per_customer = fact.groupBy("customer_id").agg(F.sum("total_amount").alias("revenue"))
    view = current.customer_current_view(customer_snapshot).select("customer_id", "sales_person")
    return (
        per_customer.join(view, "customer_id", "left")
        .groupBy("sales_person")
        .agg(F.count(F.lit(1)).alias("customers"), revenue_sum("revenue").alias("revenue"))
    )


def sales_person_portfolio_of(fact: DataFrame, customer_snapshot: DataFrame) -> DataFrame:
    view = current.customer_current_view(customer_snapshot).select("customer_id", "sales_person")
    portfolio = view.groupBy("sales_person").agg(F.count(F.lit(1)).alias("customers"))
    active = (
        dated(fact)
        .select("customer_id", F.year("order_date").alias("order_year"))
        .distinct()
        .join(view, "customer_id", "inner")
        .groupBy("sales_person", "order_year")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(portfolio, "sales_person", "inner").select(
        "sales_person", F.col("order_year").cast("int"), "customers", "active_customers"
    )


def repeat_purchase_gaps_of(fact: DataFrame) -> DataFrame:
    """Days between a customer's distinct order dates.

    The window is keyed by customer over distinct order days, so even the busiest
    customer's partition holds at most one row per calendar day.
    """
    days = dated(fact).select("customer_id", F.to_date("order_date").alias("order_date")).distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    return (
        days.withColumn("prev_order_date", F.lag("order_date").over(w))
        .where(F.col("prev_order_date").isNotNull())
        .select(
            "customer_id",
            "order_date",
            "prev_order_date",
            F.datediff("order_date", "prev_order_date").cast("int").alias("gap_days"),
        )
    )


def customer_cohort_retention_of(fact: DataFrame) -> DataFrame:
    months = dated(fact).select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("m")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("m").alias("cohort_month"))
    return (
        months.join(cohorts, "customer_id")
        .select(
            "cohort_month",
            (
                (F.year("m") - F.year("cohort_month")) * 12 + F.month("m") - F.month("cohort_month")
            ).cast("int").alias("month_offset"),
        )
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


# -- jobs -------------------------------------------------------------------------


def customer_current_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest customer-file record of each customer."""
    return current.customer_current_view(Sources(spark, sf_dir).customer_snapshot)


def customers_without_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers of the customer file with no order line in the warehouse fact."""
    s = Sources(spark, sf_dir)
    return customers_without_orders_of(warehouse_fact_of(s), s.customer_snapshot)


def revenue_by_sales_person(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue per sales person of each customer's current record."""
    s = Sources(spark, sf_dir)
    return revenue_by_sales_person_of(warehouse_fact_of(s), s.customer_snapshot)


def sales_person_portfolio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per sales person and year: current customers and those who ordered."""
    s = Sources(spark, sf_dir)
    return sales_person_portfolio_of(warehouse_fact_of(s), s.customer_snapshot)


def repeat_purchase_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days from each customer's previous distinct order date."""
    return repeat_purchase_gaps_of(warehouse_fact_of(Sources(spark, sf_dir)))


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active customers per first-order month and months since."""
    return customer_cohort_retention_of(warehouse_fact_of(Sources(spark, sf_dir)))


# -- reference SQL (DuckDB) ----------------------------------------------------------

CURRENT_VIEW_CTE = f"""
current_view AS (
    SELECT customer_id, company_name, sales_person, modified_date FROM (
        SELECT customer_id, company_name, sales_person, {ts('modified_date')} AS modified_date,
               row_number() OVER (PARTITION BY customer_id
                   ORDER BY {ts('modified_date')} DESC NULLS LAST, company_name DESC NULLS LAST,
                            sales_person DESC NULLS LAST) AS rn
        FROM customer_snapshot)
    WHERE rn = 1
)"""

CUSTOMER_CURRENT_VIEW_SQL = "WITH" + CURRENT_VIEW_CTE + "\nSELECT * FROM current_view"

CUSTOMERS_WITHOUT_ORDERS_SQL = REPLAY_CTE + "," + CURRENT_VIEW_CTE + """
SELECT customer_id, company_name, sales_person FROM current_view
WHERE customer_id NOT IN (SELECT customer_id FROM warehouse_fact WHERE customer_id IS NOT NULL)"""

REVENUE_BY_SALES_PERSON_SQL = REPLAY_CTE + "," + CURRENT_VIEW_CTE + """
SELECT v.sales_person, count(DISTINCT f.customer_id) AS customers,
       CAST(sum(f.total_amount) AS DECIMAL(38,4)) AS revenue
FROM warehouse_fact f LEFT JOIN current_view v ON v.customer_id = f.customer_id
GROUP BY 1"""

SALES_PERSON_PORTFOLIO_SQL = REPLAY_CTE + "," + CURRENT_VIEW_CTE + """,
portfolio AS (SELECT sales_person, count(*) AS customers FROM current_view GROUP BY 1),
active AS (
    SELECT v.sales_person, CAST(year(f.order_date) AS INTEGER) AS order_year,
           count(DISTINCT f.customer_id) AS active_customers
    FROM warehouse_fact f JOIN current_view v ON v.customer_id = f.customer_id
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.sales_person, a.order_year, p.customers, a.active_customers
FROM active a JOIN portfolio p ON p.sales_person = a.sales_person"""

REPEAT_PURCHASE_GAPS_SQL = REPLAY_CTE + """
SELECT customer_id, order_date, prev_order_date, CAST(order_date - prev_order_date AS INTEGER) AS gap_days FROM (
    SELECT customer_id, order_date, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS prev_order_date
    FROM (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS order_date
          FROM warehouse_fact WHERE order_date IS NOT NULL))
WHERE prev_order_date IS NOT NULL"""

CUSTOMER_COHORT_RETENTION_SQL = REPLAY_CTE + """,
months AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m
           FROM warehouse_fact WHERE order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM months GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(m.m) - year(c.cohort_month)) * 12 + month(m.m) - month(c.cohort_month) AS INTEGER) AS month_offset,
       count(DISTINCT m.customer_id) AS customers
FROM months m JOIN cohorts c ON c.customer_id = m.customer_id GROUP BY 1, 2"""
