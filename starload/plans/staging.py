"""The staging run: load extracts into the stored fact, customer and product tables.

StagingLoader works on three catalog tables of one database:

1. create each table with its target schema unless it exists (existing rows stay);
2. append the initial extract's fact rows, unguarded;
3. read the high-water mark from the stored fact and append the incremental
   extract's rows dated strictly after it, writing nothing when none qualify;
4. append the customer and product dimension rows as full snapshots;
5. replace every table by its distinct rows.

Every append checks the NOT NULL, length and SMALLINT rules in its write job, so a
violation fails that job and leaves the table with its earlier rows.  Running the
whole sequence again, or restarting it after a stop at any step, ends in the same
tables: re-appended rows are removed by step 5, and the mark read in step 3 has
already moved past rows loaded by the stopped run.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import dims
from starload.operators.current import customer_current_view
from starload.operators.fact import (
    FACT_DETAIL_COLUMNS,
    FACT_HEADER_COLUMNS,
    JOIN_KEYS,
    batch_facts,
    dated_orders,
    sales_fact,
)
from starload.operators.marks import after_mark, high_water_mark
from starload.plans.oracle_sql import BATCH_FACTS_CTE, REPLAY_CTE, text, ts
from starload.schemas import CUSTOMER, FACT_COLUMNS, PRODUCT, SALES_ORDER, TargetTable
from starload.session import checkpoint_root, fresh_database, scratch_folder
from starload.sinks import catalog
from starload.sources import Sources, bind_columns


ALL_TARGETS = (SALES_ORDER, CUSTOMER, PRODUCT)
STORED_NAMES = {SALES_ORDER.name: "staged_sales_order", CUSTOMER.name: "staged_customer", PRODUCT.name: "staged_product"}


class StagingLoader:
    """Loads extract batches into the stored tables of one catalog database.

    targets names the tables that the loader keeps; whole runs leave the others alone.
    """

    def __init__(self, spark: SparkSession, database: str, targets: Iterable[TargetTable] = ALL_TARGETS):
        self.spark = spark
        self.database = database
        self.targets = tuple(targets)

    def name(self, target: TargetTable) -> str:
        return f"{self.database}.{target.name}"

    @property
    def fact_table(self) -> str:
        return self.name(SALES_ORDER)

    @property
    def customer_table(self) -> str:
        return self.name(CUSTOMER)

    @property
    def product_table(self) -> str:
        return self.name(PRODUCT)

    def table(self, target: TargetTable) -> DataFrame:
        return self.spark.table(self.name(target))

    # -- steps ------------------------------------------------------------------

    def create_tables(self) -> DataFrame:
        """Ensure the loader's tables exist; one row per table: existed, row_count after."""
        rows = []
        for target in self.targets:
            created = catalog.create_table_if_absent(self.spark, self.name(target), target)
            rows.append((target.name, not created, self.table(target).count()))
        return self.spark.createDataFrame(rows, "table_name string, existed boolean, row_count bigint")

    def load_initial(self, header: DataFrame, detail: DataFrame, batch: int = 0) -> None:
        """Append every fact row of the initial batch, duplicates included."""
        catalog.append_rows(sales_fact(header, detail, batch), self.fact_table, SALES_ORDER)

    def mark(self) -> str:
        """The stored fact's high-water mark as ISO text (no zone)."""
        value = high_water_mark(self.table(SALES_ORDER)).first()["mark"]
        return value.isoformat(sep=" ")

    def increment(self, header: DataFrame, detail: DataFrame, batch: int, mark: str) -> DataFrame:
        """The batch's fact rows dated strictly after mark."""
        return sales_fact(header, detail, batch).where(after_mark(F.lit(mark).cast("timestamp_ntz")))

    def load_increment(self, header: DataFrame, detail: DataFrame, batch: int) -> DataFrame:
        """Append the batch's rows after the stored mark; returns the stored rows after that mark.

        Until the next load these are exactly the rows appended, read back without a
        second join.  Whether there are any to append is seen from the order dates,
        without joining the lines' values.
        """
        mark = self.mark()
        later = after_mark(F.lit(mark).cast("timestamp_ntz"))
        if not dated_orders(header, detail, [batch]).where(later).isEmpty():
            catalog.append_rows(self.increment(header, detail, batch, mark), self.fact_table, SALES_ORDER)
        return self.table(SALES_ORDER).where(later)

    def load_customers(self, customer_snapshot: DataFrame) -> None:
        catalog.append_rows(dims.customer_dim(customer_snapshot), self.customer_table, CUSTOMER)

    def load_products(self, product_master: DataFrame, product_category: DataFrame) -> None:
        catalog.append_rows(dims.product_dim(product_master, product_category), self.product_table, PRODUCT)

    def remove_duplicates(self) -> dict[str, int]:
        """Replace each of the loader's tables by its distinct rows; rows removed per table."""
        return {t.name: catalog.replace_with_distinct(self.spark, self.name(t)) for t in self.targets}

    def merge_customers(self, customer_snapshot: DataFrame) -> None:
        """Upsert: one row per customer, the newest customer-file record winning.

        Customers absent from the file keep their stored row (the greatest by company
        name, then sales person, when several differ).
        """
        stored = self.table(CUSTOMER)
        kept = stored.groupBy("customer_id").agg(F.max(F.struct("company_name", "sales_person")).alias("r"))
        kept = kept.select("customer_id", "r.company_name", "r.sales_person")
        newest = customer_current_view(customer_snapshot).select("customer_id", "company_name", "sales_person")
        merged = kept.join(newest.select("customer_id"), "customer_id", "left_anti").unionByName(newest)
        catalog.replace_rows(self.spark, self.customer_table, merged, CUSTOMER)

    def backfill(self, header: DataFrame, detail: DataFrame) -> int:
        """Append the fact rows of any batch that the stored fact lacks, each once; returns how many.

        These are the rows that a mark dropped: late, on the mark or undated.  Rows are
        compared whole, null equal to null, by a hash of all their columns, so no order,
        date or customer gathers in one task.
        """
        checkpoint_root(self.spark)
        facts = batch_facts(header, detail).select(*FACT_COLUMNS)
        missing = facts.subtract(self.table(SALES_ORDER)).checkpoint()
        rows = missing.count()
        if rows:
            catalog.append_rows(missing, self.fact_table, SALES_ORDER)
        return rows

    def merge_orders(self, header: DataFrame, detail: DataFrame) -> None:
        """Upsert whole orders: each order keeps the distinct rows of the latest batch that has any for it.

        Orders in no batch keep their distinct stored rows.  The latest batch is found from
        the orders' keys alone, before their lines are joined.
        """
        latest = dated_orders(header, detail).groupBy("sales_order_id").agg(F.max("batch_no").alias("batch_no"))
        newest = batch_facts(header, detail).join(latest, JOIN_KEYS, "left_semi").select(*FACT_COLUMNS)
        others = self.table(SALES_ORDER).join(latest, "sales_order_id", "left_anti").select(*FACT_COLUMNS)
        catalog.replace_rows(self.spark, self.fact_table, newest.unionByName(others).distinct(), SALES_ORDER)

    # -- whole runs -----------------------------------------------------------------

    def run(self, sources: Sources, increments: Iterable[int] = (1,)) -> None:
        """One staging run: create, initial load, increments in order, dimensions, dedup."""
        self.create_tables()
        if SALES_ORDER in self.targets:
            self.load_initial(sources.order_header, sources.order_detail)
            for batch in sorted(increments):
                self.load_increment(sources.order_header, sources.order_detail, batch)
        if CUSTOMER in self.targets:
            self.load_customers(sources.customer_snapshot)
        if PRODUCT in self.targets:
            self.load_products(sources.product_master, sources.product_category)
        self.remove_duplicates()


def restore_stored_tables(loader: StagingLoader, sources: Sources) -> None:
    """Copy the loader's tables from a folder's stored ones (staged_*) as they are."""
    for target in loader.targets:
        name = STORED_NAMES[target.name]
        catalog.create_table_if_absent(loader.spark, loader.name(target), target)
        stored = bind_columns(sources.table(name), {f.name: f.dtype for f in target.fields}, name)
        catalog.append_rows(stored, loader.name(target), target)


def loader_for(
    spark: SparkSession, sf_dir: str, purpose: str, targets: Iterable[TargetTable] = ALL_TARGETS
) -> tuple[StagingLoader, Sources]:
    """A loader on a new database holding copies of the folder's stored tables named by targets."""
    sources = Sources(spark, sf_dir)
    loader = StagingLoader(spark, fresh_database(spark, purpose), targets)
    restore_stored_tables(loader, sources)
    return loader, sources


def increment_batches(header: DataFrame) -> list[int]:
    """Batch numbers after the initial extract, ascending (one small aggregate)."""
    rows = bind_columns(header, {"batch_no": "int"}, "order_header").where("batch_no > 0").distinct().collect()
    return sorted(r["batch_no"] for r in rows)


@dataclass
class OrdersByBatch:
    """Order headers and lines stored by batch, so that each load reads only the files of its own."""

    order_header: DataFrame
    order_detail: DataFrame


def store_orders_by_batch(spark: SparkSession, sources: Sources) -> OrdersByBatch:
    """Copies the columns that the fact needs into one folder per batch, in one pass over each extract."""
    folder = scratch_folder(spark, "orders-by-batch")

    def stored(extract: DataFrame, columns: dict[str, str], name: str) -> DataFrame:
        rows = bind_columns(extract, columns, name)
        rows.write.partitionBy("batch_no").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    return OrdersByBatch(
        stored(sources.order_header, FACT_HEADER_COLUMNS, "order_header"),
        stored(sources.order_detail, FACT_DETAIL_COLUMNS, "order_detail"),
    )


# -- jobs -------------------------------------------------------------------------


def create_target_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ensure the three stored tables exist, reporting whether each did and its rows."""
    loader, _ = loader_for(spark, sf_dir, "create")
    return loader.create_tables()


def initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored fact after appending the initial extract unguarded."""
    loader, s = loader_for(spark, sf_dir, "initial", [SALES_ORDER])
    loader.load_initial(s.order_header, s.order_detail)
    return loader.table(SALES_ORDER)


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the first incremental extract appended after the initial load's mark."""
    loader, s = loader_for(spark, sf_dir, "increment", [SALES_ORDER])
    loader.load_initial(s.order_header, s.order_detail)
    return loader.load_increment(s.order_header, s.order_detail, 1)


def customer_dimension_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored customer table after appending the customer file's rows."""
    loader, s = loader_for(spark, sf_dir, "customers", [CUSTOMER])
    loader.load_customers(s.customer_snapshot)
    return loader.table(CUSTOMER)


def product_dimension_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored product table after appending the product rows."""
    loader, s = loader_for(spark, sf_dir, "products", [PRODUCT])
    loader.load_products(s.product_master, s.product_category)
    return loader.table(PRODUCT)


def dedup_fact_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored fact after whole-row duplicate removal."""
    loader, _ = loader_for(spark, sf_dir, "dedup-fact", [SALES_ORDER])
    loader.remove_duplicates()
    return loader.table(SALES_ORDER)


def dedup_customer_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored customer table after whole-row duplicate removal."""
    loader, _ = loader_for(spark, sf_dir, "dedup-customer", [CUSTOMER])
    loader.remove_duplicates()
    return loader.table(CUSTOMER)


def dedup_product_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored product table after whole-row duplicate removal."""
    loader, _ = loader_for(spark, sf_dir, "dedup-product", [PRODUCT])
    loader.remove_duplicates()
    return loader.table(PRODUCT)


def staging_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored fact after one staging run over batches 0 and 1."""
    loader, s = loader_for(spark, sf_dir, "run")
    loader.run(s)
    return loader.table(SALES_ORDER)


def staging_run_customer_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored customer table after one staging run."""
    loader, s = loader_for(spark, sf_dir, "run-customer", [CUSTOMER])
    loader.run(s)
    return loader.table(CUSTOMER)


def staging_run_product_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored product table after one staging run."""
    loader, s = loader_for(spark, sf_dir, "run-product", [PRODUCT])
    loader.run(s)
    return loader.table(PRODUCT)


def staging_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored fact after the staging run is executed twice: equal to one run."""
    loader, s = loader_for(spark, sf_dir, "rerun")
    loader.run(s)
    loader.run(s)
    return loader.table(SALES_ORDER)


def replayed_loader(spark: SparkSession, sf_dir: str, purpose: str) -> tuple[StagingLoader, OrdersByBatch]:
    """A loader whose fact holds every batch, loaded in order, without repeated rows."""
    loader, s = loader_for(spark, sf_dir, purpose, [SALES_ORDER])
    orders = store_orders_by_batch(spark, s)
    loader.load_initial(orders.order_header, orders.order_detail)
    for batch in increment_batches(orders.order_header):
        loader.load_increment(orders.order_header, orders.order_detail, batch)
    loader.remove_duplicates()
    return loader, orders


def replay_increments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored fact after loading batch 0, then every later batch in order, then dedup."""
    loader, _ = replayed_loader(spark, sf_dir, "replay")
    return loader.table(SALES_ORDER)


def backfill_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored fact once the rows that the marks dropped are added to it."""
    loader, orders = replayed_loader(spark, sf_dir, "backfill")
    loader.backfill(orders.order_header, orders.order_detail)
    return loader.table(SALES_ORDER)


def merge_order_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored fact after replacing every order by its version in the latest extract."""
    loader, s = loader_for(spark, sf_dir, "merge-orders", [SALES_ORDER])
    loader.merge_orders(s.order_header, s.order_detail)
    return loader.table(SALES_ORDER)


def merge_customer_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored customer table after upserting the customer file into it."""
    loader, s = loader_for(spark, sf_dir, "merge", [CUSTOMER])
    loader.merge_customers(s.customer_snapshot)
    return loader.table(CUSTOMER)


# -- reference SQL (DuckDB) ----------------------------------------------------------

_FACT = "sales_order_id, order_date, customer_id, product_id, unit_price, order_qty, tax_amt, total_amount"

_CUSTOMER_ROWS = f"""SELECT customer_id, {text('company_name')} AS company_name, {text('sales_person')} AS sales_person
    FROM customer_snapshot"""

_PRODUCT_ROWS = f"""SELECT p.product_id, p.product_category_id, {text('p.name')} AS product_name,
           {text('c.name')} AS product_category_name
    FROM product_master p LEFT JOIN product_category c ON c.product_category_id = p.product_category_id"""

INITIAL_LOAD_SQL = (
    "WITH" + BATCH_FACTS_CTE + f"\nSELECT {_FACT} FROM staged_sales_order\nUNION ALL SELECT {_FACT} FROM batch_facts WHERE batch_no = 0"
)

INCREMENTAL_LOAD_SQL = REPLAY_CTE + f"\nSELECT {_FACT} FROM cut_facts WHERE batch_no = 1 AND loaded"

STAGING_RUN_SQL = REPLAY_CTE + f"""
SELECT DISTINCT * FROM (
    SELECT {_FACT} FROM stored
    UNION ALL SELECT {_FACT} FROM cut_facts WHERE batch_no IN (0, 1) AND loaded)"""

STAGING_RUN_CUSTOMER_TABLE_SQL = f"""
SELECT DISTINCT * FROM (SELECT customer_id, company_name, sales_person FROM staged_customer
                        UNION ALL {_CUSTOMER_ROWS})"""

STAGING_RUN_PRODUCT_TABLE_SQL = f"""
SELECT DISTINCT * FROM (SELECT product_id, product_category_id, product_name, product_category_name FROM staged_product
                        UNION ALL {_PRODUCT_ROWS})"""

CUSTOMER_DIMENSION_LOAD_SQL = f"""
SELECT customer_id, company_name, sales_person FROM staged_customer UNION ALL {_CUSTOMER_ROWS}"""

PRODUCT_DIMENSION_LOAD_SQL = f"""
SELECT product_id, product_category_id, product_name, product_category_name FROM staged_product
UNION ALL {_PRODUCT_ROWS}"""

DEDUP_FACT_TABLE_SQL = f"SELECT DISTINCT {_FACT} FROM staged_sales_order"
DEDUP_CUSTOMER_TABLE_SQL = "SELECT DISTINCT customer_id, company_name, sales_person FROM staged_customer"
DEDUP_PRODUCT_TABLE_SQL = (
    "SELECT DISTINCT product_id, product_category_id, product_name, product_category_name FROM staged_product"
)

CREATE_TARGET_TABLES_SQL = """
SELECT 'sales_order' AS table_name, true AS existed, count(*) AS row_count FROM staged_sales_order
UNION ALL SELECT 'customer', true, count(*) FROM staged_customer
UNION ALL SELECT 'product', true, count(*) FROM staged_product"""

BACKFILL_LATE_ROWS_SQL = "WITH" + BATCH_FACTS_CTE + f"""
SELECT {_FACT} FROM staged_sales_order UNION SELECT {_FACT} FROM batch_facts"""

MERGE_ORDER_EXTRACTS_SQL = "WITH" + BATCH_FACTS_CTE + f""",
versions AS (SELECT -1 AS batch_no, {_FACT} FROM staged_sales_order UNION SELECT batch_no, {_FACT} FROM batch_facts),
ranked AS (SELECT *, max(batch_no) OVER (PARTITION BY sales_order_id) AS latest FROM versions)
SELECT {_FACT} FROM ranked WHERE batch_no = latest"""

MERGE_CUSTOMER_SNAPSHOT_SQL = f"""
WITH newest AS (
    SELECT customer_id, company_name, sales_person FROM (
        SELECT customer_id, company_name, sales_person,
               row_number() OVER (PARTITION BY customer_id
                   ORDER BY {ts('modified_date')} DESC NULLS LAST, company_name DESC NULLS LAST,
                            sales_person DESC NULLS LAST) AS rn
        FROM customer_snapshot) WHERE rn = 1),
kept AS (
    SELECT customer_id, company_name, sales_person FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
                   ORDER BY company_name DESC NULLS LAST, sales_person DESC NULLS LAST) AS rn
        FROM staged_customer) WHERE rn = 1)
SELECT * FROM newest
UNION ALL SELECT * FROM kept WHERE customer_id NOT IN (SELECT customer_id FROM newest)"""
