"""Comma-separated extract files, made up for the test, bound by their own header lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from starload.plans import staging
from starload.plans.oracle_sql import REPLAY_INCREMENTS_SQL
from starload.plans.text_files import csv_extract_read, load_text_extracts, read_text_extracts
from starload.schemas import EXTRACTS
from tests.compare import assert_same_rows

SCHEMA = "file_id long, extract string, batch_no int, line_no long, line string"


def test_columns_are_bound_by_name(spark):
    files = {
        1: ("customer", ["CustomerID,CompanyName,SalesPerson", '7,"A ""B"", C ","dom\\x"', '8,NA,""']),
        2: ("customer", ["SalesPerson,Extra,CompanyName,CustomerID", '"dom\\x",1,"A ""B"", C ","7"']),
        3: ("order_detail", ["SalesOrderID,OrderQty,ProductID,UnitPrice", '1,-2,"3",1.00004']),
        4: ("order_header", ["TaxAmt,CustomerID,OrderDate,SalesOrderID", '"NULL",5,2021-06-01 10:00:00.000000,9']),
    }
    rows = [(f, kind, 0, i, line) for f, (kind, lines) in files.items() for i, line in enumerate(lines, 1)]
    got = [r.asDict() for r in read_text_extracts(spark.createDataFrame(rows, SCHEMA)).collect()]
    customers = sorted((r["customer_id"], r["company_name"], r["sales_person"]) for r in got if r["extract"] == "customer")
    assert customers == [(7, 'A "B", C ', "dom\\x")] * 2 + [(8, None, None)]
    line = next(r for r in got if r["extract"] == "order_detail")
    assert (line["order_qty"], line["unit_price"], line["tax_amt"]) == (-2, Decimal("1.00004"), None)
    header = next(r for r in got if r["extract"] == "order_header")
    assert (header["order_date"], header["tax_amt"]) == (dt.datetime(2021, 6, 1, 10), None)


@pytest.mark.parametrize("lines", [["CustomerID,CompanyName", "1,a"], ["CustomerID,CompanyName,SalesPerson", "x1,a,b"]])
def test_files_that_cannot_be_loaded_fail(spark, lines):
    rows = [(1, "customer", 0, i, line) for i, line in enumerate(lines, 1)]
    with pytest.raises(Exception, match="lacks salesperson|cannot parse customer_id"):
        read_text_extracts(spark.createDataFrame(rows, SCHEMA)).collect()


def test_stored_files_are_read_whole(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/extract_file_line.parquet").where("line_no > 1").count()
    assert csv_extract_read(spark, small_dir).count() == lines


# Extract tables that the reference SQL reads, by the kind of file they come from.
TABLES = {
    "order_header": "order_header",
    "order_detail": "order_detail",
    "customer": "customer_snapshot",
    "product": "product_master",
    "product_category": "product_category",
}


def duckdb_over_files(spark, folder, scratch):
    """The folder's file lines written as real files and read by DuckDB's own CSV reader."""
    con = duckdb.connect()
    lines = spark.read.parquet(f"{folder}/extract_file_line.parquet").orderBy("file_id", "line_no").collect()
    files = {}
    for r in lines:
        files.setdefault((r.extract, r.batch_no, r.file_id), []).append(r.line)
    parts = {table: [] for table in TABLES.values()}
    for (extract, batch, file_id), text in files.items():
        (scratch / f"{file_id}.csv").write_text("\n".join(text) + "\n")
        table = TABLES[extract]
        names = {n.replace("_", "").lower(): n for n in EXTRACTS[table]}
        types = {"bigint": "BIGINT", "int": "INTEGER"}
        columns = [names[c.strip('"').replace("_", "").lower()] for c in text[0].split(",")]
        chosen = ", ".join(f"CAST(nullif({c}, '') AS {types.get(EXTRACTS[table][c], 'VARCHAR')}) AS {c}" for c in columns)
        named = ", ".join(f"'{c}': 'VARCHAR'" for c in columns)
        parts[table].append(
            f"SELECT {batch} AS batch_no, {chosen} FROM read_csv('{scratch}/{file_id}.csv', header=false, skip=1, quote='\"',"
            f" escape='\"', delim=',', auto_detect=false, columns={{{named}}})"
        )
    for table, selects in parts.items():
        con.execute(f"CREATE VIEW {table} AS " + " UNION ALL BY NAME ".join(selects))
    for table in staging.STORED_NAMES.values():
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def test_files_are_loaded_batch_by_batch(spark, small_dir, tmp_path):
    loader, s = staging.loader_for(spark, small_dir, "files-test")
    load_text_extracts(loader, s.table("extract_file_line"))
    con = duckdb_over_files(spark, small_dir, tmp_path)
    wanted = [REPLAY_INCREMENTS_SQL, staging.STAGING_RUN_CUSTOMER_TABLE_SQL, staging.STAGING_RUN_PRODUCT_TABLE_SQL]
    for target, sql in zip(staging.ALL_TARGETS, wanted):
        assert_same_rows(loader.table(target), con.execute(sql).fetchall())


# Made-up files with one fault each, and the table whose load it stops; none if nothing may be loaded.
FAULTS = [
    ("order_detail", ["SalesOrderID,OrderQty,ProductID", "1,1,1"], None, "lacks unitprice"),
    ("order_detail", ["SalesOrderID,OrderQty,ProductID,UnitPrice", "1,40000,1,1"], staging.SALES_ORDER, "SMALLINT"),
    ("customer", ["CustomerID,CompanyName,SalesPerson", "1,NA,p"], staging.CUSTOMER, "NOT NULL"),
    ("product", ["ProductID,Name,ProductCategoryID", "1," + "x" * 51 + ",1"], staging.PRODUCT, "longer than 50"),
]


@pytest.mark.parametrize("extract,text,target,message", FAULTS)
def test_faulty_file_leaves_its_table_unchanged(spark, small_dir, extract, text, target, message):
    loader, _ = staging.loader_for(spark, small_dir, "faulty-file")
    before = {t: loader.table(t).count() for t in staging.ALL_TARGETS}
    files = [("order_header", ["SalesOrderID,OrderDate,CustomerID,TaxAmt", "1,2022-01-01 00:00:00,1,1"]), (extract, text)]
    rows = [(f, kind, 0, i, line) for f, (kind, lines) in enumerate(files) for i, line in enumerate(lines, 1)]
    with pytest.raises(Exception, match=message):
        load_text_extracts(loader, spark.createDataFrame(rows, SCHEMA))
    unchanged = staging.ALL_TARGETS if target is None else [target]
    assert all(loader.table(t).count() == before[t] for t in unchanged)
