"""Data-quality reports: what the load silently drops, multiplies, keeps apart or rejects.

Each report is one or two aggregates over the extracts; joins happen between
pre-aggregated keys, never between raw rows and raw rows, so repeated keys do not fan
out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starload.functions import is_missing, parse_decimal, parse_timestamp
from starload.operators import dedup, dims
from starload.operators.constraints import count_violations, violation_checks
from starload.operators.fact import JOIN_KEYS, batch_facts, sales_fact
from starload.plans.extracts import line_amounts
from starload.plans.oracle_sql import BATCH_FACTS_CTE, FACT_COLUMNS_SQL, REPLAY_CTE, dec, missing, text, ts
from starload.plans.warehouse import stored_fact, warehouse_fact_of
from starload.schemas import CUSTOMER, EXTRACTS, PRODUCT, SALES_ORDER
from starload.session import checkpoint_root
from starload.sources import Sources, bind_columns

# Most ids sent to every executor: some 10 MB.
BROADCAST_IDS = 500_000


def _keys(df: DataFrame, table: str) -> DataFrame:
    return bind_columns(df, {"sales_order_id": "bigint", "batch_no": "int"}, table)


def orphan_detail_lines_of(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Lines whose batch holds no header with their order id, as stored."""
    return detail.join(_keys(header, "order_header").distinct(), JOIN_KEYS, "left_anti")


def headers_without_lines_of(header: DataFrame, detail: DataFrame) -> DataFrame:
    headers = _keys(header, "order_header").groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("header_rows"))
    return headers.join(_keys(detail, "order_detail").distinct(), JOIN_KEYS, "left_anti")


def products_without_category_of(product_master: DataFrame, product_category: DataFrame) -> DataFrame:
    products = bind_columns(
        product_master, {"product_id": "bigint", "product_category_id": "bigint"}, "product_master"
    ).distinct()
    cats = bind_columns(product_category, {"product_category_id": "bigint"}, "product_category")
    return products.join(cats, "product_category_id", "left_anti").select("product_id", "product_category_id")


def customer_attribute_changes_of(customer_snapshot: DataFrame) -> DataFrame:
    rows = dims.customer_dim(customer_snapshot).distinct()
    return (
        rows.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.countDistinct("sales_person").alias("sales_people"))
        .where(F.col("versions") >= 2)
    )


def reused_order_ids_of(header: DataFrame) -> DataFrame:
    return (
        _keys(header, "order_header")
        .groupBy("sales_order_id")
        .agg(
            F.countDistinct("batch_no").alias("batches"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
        .where(F.col("batches") >= 2)
    )


def missing_value_profile_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, and values that are null or (text) a token.

    One aggregate pass per table computes every column's count at once.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(cols):
            col = F.col(f"`{c}`")
            pred = is_missing(col) if isinstance(df.schema[c].dataType, StringType) else col.isNull()
            aggs.append(F.count_if(pred).alias(f"m{i}"))
        stack = ", ".join(f"'{c}', m{i}" for i, c in enumerate(cols))
        parts.append(
            df.agg(*aggs).selectExpr(
                f"'{name}' AS table_name", f"stack({len(cols)}, {stack}) AS (column_name, missing)", "__rows AS rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("rows").cast("bigint"), F.col("missing").cast("bigint"))


def tax_overcount_by_order_of(header: DataFrame, detail: DataFrame) -> DataFrame:
    facts = batch_facts(header, detail)
    return (
        facts.groupBy("sales_order_id", "batch_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max("tax_amt").alias("header_tax"),
            F.sum("tax_amt").cast("decimal(38,4)").alias("fact_tax"),
            F.count("tax_amt").alias("taxed"),
        )
        .where((F.col("taxed") > 0) & (F.col("fact_tax") != F.col("header_tax")))
        .select("sales_order_id", "batch_no", "lines", "header_tax", "fact_tax")
    )


def detail_fanout_orders_of(header: DataFrame, detail: DataFrame) -> DataFrame:
    headers = _keys(header, "order_header").groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("header_rows"))
    lines = _keys(detail, "order_detail").groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("detail_rows"))
    return (
        headers.where(F.col("header_rows") >= 2)
        .join(lines, JOIN_KEYS, "inner")
        .select(*JOIN_KEYS, "header_rows", "detail_rows", (F.col("header_rows") * F.col("detail_rows")).alias("fact_rows"))
    )


def header_copy_fanout_of(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Headers repeated by rowguid within one extract, and the fact rows that each copy adds."""
    columns = {"sales_order_id": "bigint", "batch_no": "int", "rowguid": "string"}
    copies = (
        bind_columns(header, columns, "order_header")
        .where(F.col("rowguid").isNotNull())
        .groupBy("rowguid", "batch_no")
        .agg(F.min("sales_order_id").alias("sales_order_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    lines = _keys(detail, "order_detail").groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    return copies.join(lines, JOIN_KEYS, "left").select(
        "rowguid", "batch_no", "sales_order_id", "copies", F.coalesce("rows", F.lit(0)).cast("bigint").alias("fact_rows_per_copy")
    )


def new_rows_not_stored_of(stored: DataFrame, header: DataFrame, detail: DataFrame) -> DataFrame:
    """Distinct FACT(0) rows absent from the stored fact (EXCEPT DISTINCT, nulls equal)."""
    return sales_fact(header, detail, 0).subtract(stored_fact(stored))


def company_name_variants_of(customer_snapshot: DataFrame) -> DataFrame:
    """Per customer, spellings of a company name equal after folding case and trailing blanks."""
    names = bind_columns(
        customer_snapshot, {"customer_id": "bigint", "company_name": "string"}, "customer_snapshot"
    ).where(F.col("company_name").isNotNull())
    # Letter by letter, so that a letter's lower case never depends on its neighbours; a dotted I has one letter too.
    letters = F.split(F.translate(F.rtrim("company_name"), "İ", "i"), "")
    folded = names.select(
        "customer_id", "company_name", F.array_join(F.transform(letters, lambda c: F.lower(c)), "").alias("folded_name")
    ).distinct()
    return (
        folded.groupBy("customer_id", "folded_name")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def subtotal_mismatch_orders_of(header: DataFrame, detail: DataFrame) -> DataFrame:
    subtotals = (
        bind_columns(header, {"sales_order_id": "bigint", "batch_no": "int", "sub_total": "string"}, "order_header")
        .select(*JOIN_KEYS, parse_decimal("sub_total", "order_header.sub_total", 19, 4).alias("sub_total"))
        .distinct()
    )
    sums = (
        line_amounts(detail)
        .groupBy(*JOIN_KEYS)
        .agg(F.sum("line_amount").alias("exact_sum"))
        .select(*JOIN_KEYS, F.col("exact_sum").cast("decimal(38,4)").alias("line_sum"))
    )
    return (
        subtotals.join(sums, JOIN_KEYS, "inner")
        .where(F.abs(F.col("sub_total") - F.col("line_sum")) > F.lit(0.01).cast("decimal(3,2)"))
        .select(*JOIN_KEYS, "sub_total", "line_sum")
    )


def check_constraints_of(sources: Sources) -> DataFrame:
    """Rows of every built fact and dimension row set breaking a stored-table rule."""
    facts = batch_facts(sources.order_header, sources.order_detail, strict=False)
    # A quantity out of range is null once narrowed, but not missing.
    missing = ("order_qty", "not_null", F.col("source_qty").isNull())
    fact_checks = [missing if c[:2] == missing[:2] else c for c in violation_checks(SALES_ORDER)] + [
        ("order_qty", "range", ~F.col("source_qty").between(-32768, 32767))
    ]
    return (
        count_violations(facts, "sales_order", fact_checks)
        .unionByName(count_violations(dims.customer_dim(sources.customer_snapshot), "customer", violation_checks(CUSTOMER)))
        .unionByName(
            count_violations(
                dims.product_dim(sources.product_master, sources.product_category), "product", violation_checks(PRODUCT)
            )
        )
    )


def _unknown_ids(used: list[DataFrame], known: list[DataFrame]) -> DataFrame:
    """The distinct ids of `used` that none of `known` holds, broadcast when they are few.

    There is at most one row per id, and mostly none, so the fact that they are matched
    with needn't be shuffled.  More than BROADCAST_IDS of them are joined like any table.
    """
    union = lambda parts: reduce(DataFrame.union, parts).distinct()
    checkpoint_root(used[0].sparkSession)
    ids = union(used).join(union(known), used[0].columns, "left_anti").checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def fact_orphan_keys_of(fact: DataFrame, sources: Sources) -> DataFrame:
    """Rows of the warehouse fact whose customer or product the staged dimensions lack.

    fact must come from the stored fact and the extracts of `sources`.
    """
    ids = lambda table, column: bind_columns(sources.table(table), {column: "bigint"}, table)
    customers = _unknown_ids(
        [ids("staged_sales_order", "customer_id"), ids("order_header", "customer_id")],
        [ids("staged_customer", "customer_id"), ids("customer_snapshot", "customer_id")],
    ).withColumn("no_customer", F.lit(True))
    products = _unknown_ids(
        [ids("staged_sales_order", "product_id"), ids("order_detail", "product_id")],
        [ids("staged_product", "product_id"), ids("product_master", "product_id")],
    ).withColumn("no_product", F.lit(True))
    flagged = fact.join(customers, "customer_id", "left").join(products, "product_id", "left")
    no_c, no_p = F.col("no_customer").isNotNull(), F.col("no_product").isNotNull()
    return flagged.where(no_c | no_p).select(
        *SALES_ORDER.columns,
        F.when(no_c & no_p, "both").when(no_c, "customer").otherwise("product").alias("missing"),
    )


def shipping_delay_by_method_of(header: DataFrame) -> DataFrame:
    """Days from order to shipment per shipping method, over distinct header rows."""
    rows = header.distinct()
    h = bind_columns(
        rows, {"order_date": "string", "ship_date": "string", "ship_method": "string"}, "order_header"
    ).select(
        F.upper(F.trim("ship_method")).alias("method"),
        parse_timestamp("order_date", "order_header.order_date").alias("ordered"),
        parse_timestamp("ship_date", "order_header.ship_date").alias("shipped"),
    )
    delays = h.where(F.col("ordered").isNotNull() & F.col("shipped").isNotNull()).select(
        "method", F.datediff(F.to_date("shipped"), F.to_date("ordered")).alias("delay")
    )
    return delays.groupBy("method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delay").cast("double").alias("avg_delay_days"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


# -- jobs -------------------------------------------------------------------------


def orphan_detail_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines with no header of the same id in their batch."""
    s = Sources(spark, sf_dir)
    return orphan_detail_lines_of(s.order_header, s.order_detail)


def headers_without_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order headers with no lines in their batch."""
    s = Sources(spark, sf_dir)
    return headers_without_lines_of(s.order_header, s.order_detail)


def products_without_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products naming a category id that does not exist."""
    s = Sources(spark, sf_dir)
    return products_without_category_of(s.product_master, s.product_category)


def customer_attribute_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers with more than one distinct dimension row."""
    return customer_attribute_changes_of(Sources(spark, sf_dir).customer_snapshot)


def reused_order_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order ids whose headers appear in more than one extract."""
    return reused_order_ids_of(Sources(spark, sf_dir).order_header)


def duplicate_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the stored fact occurring more than once, with their copy count."""
    return dedup.duplicate_copies(stored_fact(Sources(spark, sf_dir).staged_sales_order))


def surplus_fact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every copy of a stored fact row beyond its first, numbered from 2: the rows that duplicate removal deletes."""
    return dedup.number_duplicates(stored_fact(Sources(spark, sf_dir).staged_sales_order)).where("copy_no > 1")


def missing_value_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing values per extract column."""
    s = Sources(spark, sf_dir)
    return missing_value_profile_of({name: s.table(name) for name in EXTRACTS})


def tax_overcount_by_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders whose tax, copied onto each line, sums to more than the order's tax."""
    s = Sources(spark, sf_dir)
    return tax_overcount_by_order_of(s.order_header, s.order_detail)


def detail_fanout_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders whose header repeats within its extract, multiplying their lines."""
    s = Sources(spark, sf_dir)
    return detail_fanout_orders_of(s.order_header, s.order_detail)


def header_copy_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order headers repeated within one extract, with how many fact rows each copy adds."""
    s = Sources(spark, sf_dir)
    return header_copy_fanout_of(s.order_header, s.order_detail)


def new_rows_not_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initial-extract fact rows the stored fact does not hold yet."""
    s = Sources(spark, sf_dir)
    return new_rows_not_stored_of(s.staged_sales_order, s.order_header, s.order_detail)


def company_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Company names of one customer differing only in case or trailing blanks."""
    return company_name_variants_of(Sources(spark, sf_dir).customer_snapshot)


def subtotal_mismatch_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headers whose sub-total disagrees with their lines by more than 0.01."""
    s = Sources(spark, sf_dir)
    return subtotal_mismatch_orders_of(s.order_header, s.order_detail)


def check_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per table, column and rule: rows that would fail the load."""
    return check_constraints_of(Sources(spark, sf_dir))


def fact_orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Warehouse fact rows with a customer or product unknown to the dimensions."""
    s = Sources(spark, sf_dir)
    return fact_orphan_keys_of(warehouse_fact_of(s), s)


def shipping_delay_by_method(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order-to-shipment days per shipping method."""
    return shipping_delay_by_method_of(Sources(spark, sf_dir).order_header)


# -- reference SQL (DuckDB) ----------------------------------------------------------

ORPHAN_DETAIL_LINES_SQL = """
SELECT * FROM order_detail d
WHERE NOT EXISTS (SELECT 1 FROM order_header h
                  WHERE h.sales_order_id = d.sales_order_id AND h.batch_no = d.batch_no)"""

HEADERS_WITHOUT_LINES_SQL = """
SELECT sales_order_id, batch_no, count(*) AS header_rows FROM order_header h
WHERE NOT EXISTS (SELECT 1 FROM order_detail d
                  WHERE h.sales_order_id = d.sales_order_id AND h.batch_no = d.batch_no)
GROUP BY 1, 2"""

PRODUCTS_WITHOUT_CATEGORY_SQL = """
SELECT DISTINCT product_id, product_category_id FROM product_master p
WHERE NOT EXISTS (SELECT 1 FROM product_category c WHERE c.product_category_id = p.product_category_id)"""

CUSTOMER_ATTRIBUTE_CHANGES_SQL = f"""
SELECT customer_id, count(*) AS versions, count(DISTINCT sales_person) AS sales_people FROM (
    SELECT DISTINCT customer_id, {text('company_name')} AS company_name, {text('sales_person')} AS sales_person
    FROM customer_snapshot)
GROUP BY 1 HAVING count(*) >= 2"""

REUSED_ORDER_IDS_SQL = """
SELECT sales_order_id, count(DISTINCT batch_no) AS batches, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM order_header GROUP BY 1 HAVING count(DISTINCT batch_no) >= 2"""

DUPLICATE_COPIES_SQL = f"""
SELECT {FACT_COLUMNS_SQL}, count(*) AS copies FROM staged_sales_order
GROUP BY ALL HAVING count(*) > 1"""

SURPLUS_FACT_COPIES_SQL = f"""
SELECT * FROM (
    SELECT {FACT_COLUMNS_SQL}, row_number() OVER (PARTITION BY {FACT_COLUMNS_SQL}) AS copy_no FROM staged_sales_order)
WHERE copy_no > 1"""

TAX_OVERCOUNT_BY_ORDER_SQL = "WITH" + BATCH_FACTS_CTE + """
SELECT sales_order_id, batch_no, count(*) AS lines, max(tax_amt) AS header_tax,
       CAST(sum(tax_amt) AS DECIMAL(38,4)) AS fact_tax
FROM batch_facts GROUP BY 1, 2
HAVING count(tax_amt) > 0 AND sum(tax_amt) <> max(tax_amt)"""

DETAIL_FANOUT_ORDERS_SQL = """
WITH h AS (SELECT sales_order_id, batch_no, count(*) AS header_rows FROM order_header GROUP BY 1, 2),
     d AS (SELECT sales_order_id, batch_no, count(*) AS detail_rows FROM order_detail GROUP BY 1, 2)
SELECT h.sales_order_id, h.batch_no, header_rows, detail_rows, header_rows * detail_rows AS fact_rows
FROM h JOIN d ON h.sales_order_id = d.sales_order_id AND h.batch_no = d.batch_no
WHERE header_rows >= 2"""

NEW_ROWS_NOT_STORED_SQL = "WITH" + BATCH_FACTS_CTE + f"""
SELECT {FACT_COLUMNS_SQL} FROM batch_facts WHERE batch_no = 0
EXCEPT
SELECT {FACT_COLUMNS_SQL} FROM staged_sales_order"""

HEADER_COPY_FANOUT_SQL = """
SELECT rowguid, batch_no, min(sales_order_id) AS sales_order_id, count(*) AS copies,
    (SELECT count(*) FROM order_detail d WHERE d.batch_no = h.batch_no AND d.sales_order_id = min(h.sales_order_id)) AS fact_rows_per_copy
FROM order_header h WHERE rowguid IS NOT NULL GROUP BY rowguid, batch_no HAVING count(*) >= 2"""

COMPANY_NAME_VARIANTS_SQL = """
SELECT customer_id, folded_name, count(*) AS variants FROM (
    SELECT DISTINCT customer_id, company_name, lower(rtrim(company_name, ' ')) AS folded_name
    FROM customer_snapshot WHERE company_name IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) >= 2"""

SUBTOTAL_MISMATCH_ORDERS_SQL = f"""
WITH h AS (SELECT DISTINCT sales_order_id, batch_no, {dec('sub_total', 19, 4)} AS sub_total FROM order_header),
     d AS (SELECT sales_order_id, batch_no,
                  CAST(sum({dec('unit_price')} * order_qty * (1 - {dec('unit_price_discount')})) AS DECIMAL(38,4))
                      AS line_sum
           FROM order_detail GROUP BY 1, 2)
SELECT h.sales_order_id, h.batch_no, h.sub_total, d.line_sum
FROM h JOIN d ON h.sales_order_id = d.sales_order_id AND h.batch_no = d.batch_no
WHERE abs(h.sub_total - d.line_sum) > 0.01"""

CHECK_CONSTRAINTS_SQL = "WITH" + BATCH_FACTS_CTE.replace(
    "CAST(l.order_qty AS SMALLINT) AS order_qty", "l.order_qty AS order_qty"
) + f""",
cust AS (SELECT customer_id, {text('company_name')} AS company_name, {text('sales_person')} AS sales_person
         FROM customer_snapshot),
prod AS (SELECT p.product_id, p.product_category_id, {text('p.name')} AS product_name,
                {text('c.name')} AS product_category_name
         FROM product_master p LEFT JOIN product_category c ON c.product_category_id = p.product_category_id)
SELECT 'sales_order', 'sales_order_id', 'not_null', count(*) FILTER (WHERE sales_order_id IS NULL) FROM batch_facts
UNION ALL SELECT 'sales_order', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM batch_facts
UNION ALL SELECT 'sales_order', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM batch_facts
UNION ALL SELECT 'sales_order', 'unit_price', 'not_null', count(*) FILTER (WHERE unit_price IS NULL) FROM batch_facts
UNION ALL SELECT 'sales_order', 'order_qty', 'not_null', count(*) FILTER (WHERE order_qty IS NULL) FROM batch_facts
UNION ALL SELECT 'sales_order', 'total_amount', 'not_null', count(*) FILTER (WHERE total_amount IS NULL) FROM batch_facts
UNION ALL SELECT 'sales_order', 'order_qty', 'range',
                 count(*) FILTER (WHERE order_qty < -32768 OR order_qty > 32767) FROM batch_facts
UNION ALL SELECT 'customer', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM cust
UNION ALL SELECT 'customer', 'company_name', 'not_null', count(*) FILTER (WHERE company_name IS NULL) FROM cust
UNION ALL SELECT 'customer', 'sales_person', 'not_null', count(*) FILTER (WHERE sales_person IS NULL) FROM cust
UNION ALL SELECT 'customer', 'company_name', 'length', count(*) FILTER (WHERE length(company_name) > 200) FROM cust
UNION ALL SELECT 'customer', 'sales_person', 'length', count(*) FILTER (WHERE length(sales_person) > 300) FROM cust
UNION ALL SELECT 'product', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM prod
UNION ALL SELECT 'product', 'product_category_id', 'not_null',
                 count(*) FILTER (WHERE product_category_id IS NULL) FROM prod
UNION ALL SELECT 'product', 'product_name', 'not_null', count(*) FILTER (WHERE product_name IS NULL) FROM prod
UNION ALL SELECT 'product', 'product_name', 'length', count(*) FILTER (WHERE length(product_name) > 50) FROM prod
UNION ALL SELECT 'product', 'product_category_name', 'length',
                 count(*) FILTER (WHERE length(product_category_name) > 50) FROM prod"""

FACT_ORPHAN_KEYS_SQL = REPLAY_CTE + f""",
known_c AS (SELECT customer_id FROM staged_customer UNION SELECT customer_id FROM customer_snapshot),
known_p AS (SELECT product_id FROM staged_product UNION SELECT product_id FROM product_master)
SELECT {FACT_COLUMNS_SQL},
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM known_c WHERE customer_id IS NOT NULL)
                 AND product_id NOT IN (SELECT product_id FROM known_p WHERE product_id IS NOT NULL) THEN 'both'
            WHEN customer_id NOT IN (SELECT customer_id FROM known_c WHERE customer_id IS NOT NULL) THEN 'customer'
            ELSE 'product' END AS missing
FROM warehouse_fact
WHERE customer_id NOT IN (SELECT customer_id FROM known_c WHERE customer_id IS NOT NULL)
   OR product_id NOT IN (SELECT product_id FROM known_p WHERE product_id IS NOT NULL)"""

SHIPPING_DELAY_BY_METHOD_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM order_header),
     d AS (SELECT upper(trim(ship_method, ' ')) AS method,
                  CAST({ts('ship_date')} AS DATE) - CAST({ts('order_date')} AS DATE) AS delay
           FROM h WHERE NOT {missing('order_date')} AND NOT {missing('ship_date')})
SELECT method, count(*) AS orders, avg(delay) AS avg_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1"""


def missing_value_profile_sql(tables: dict[str, dict[str, str]] = EXTRACTS) -> str:
    """Reference SQL for the missing-value profile of the given extract schemas."""
    parts = []
    for name, cols in tables.items():
        for c, dtype in cols.items():
            pred = missing(c) if dtype == "string" else f"{c} IS NULL"
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {pred}) AS missing FROM {name}"
            )
    return "\nUNION ALL ".join(parts)


MISSING_VALUE_PROFILE_SQL = missing_value_profile_sql()
