"""Loads of small extracts made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest

from starload.functions import parse_timestamp
from starload.operators.fact import sales_fact
from starload.plans import quality, staging
from starload.schemas import CUSTOMER, SALES_ORDER
from starload.session import checkpoint_root, fresh_database
from starload.sources.extracts import MissingColumnError

HEADER = "sales_order_id long, batch_no int, order_date string, customer_id long, tax_amt string"
DETAIL = "sales_order_id long, batch_no int, order_qty int, product_id long, unit_price string"
DAY = "2021-06-01 00:00:00.0000000"


def extracts(spark, headers, lines):
    return spark.createDataFrame(headers, HEADER), spark.createDataFrame(lines, DETAIL)


@pytest.fixture
def loader(spark):
    loader = staging.StagingLoader(spark, fresh_database(spark, "by-hand"))
    loader.create_tables()
    return loader


def test_amounts_are_exact_and_batches_stay_apart(spark):
    """Order 1 is used again in batch 1; its lines only meet the header of their own batch."""
    header, detail = extracts(
        spark,
        [(1, 0, DAY, 7, "2.5"), (1, 1, "2023-01-01 00:00:00.0000000", 8, "NULL")],
        [(1, 0, 10, 3, "1.00004"), (1, 1, -1, 4, "5")],
    )
    first = (1, dt.datetime(2021, 6, 1), 7, 3, Decimal("1.0000"), 10, Decimal("2.5"), Decimal("10.0004"))
    second = (1, dt.datetime(2023, 1, 1), 8, 4, Decimal("5"), -1, None, Decimal("-5"))
    assert [tuple(r) for r in sales_fact(header, detail, 0).collect()] == [first]
    assert [tuple(r) for r in sales_fact(header, detail, 1).collect()] == [second]


def test_mark_cuts_increments_strictly(spark, loader, monkeypatch):
    header, detail = extracts(
        spark,
        [(1, 0, None, 7, "1"), (2, 1, DAY, 7, "1"), (3, 2, DAY, 7, "1"), (4, 2, None, 7, "1"), (5, 2, "2022-01-01 00:00:00", 7, "1")],
        [(i, b, 1, 3, "1") for i, b in [(1, 0), (2, 1), (3, 2), (4, 2)]],
    )
    loader.load_initial(header, detail)
    assert loader.mark() == "1900-01-01 00:00:00"  # no stored row has a date
    assert [r.sales_order_id for r in loader.load_increment(header, detail, 1).collect()] == [2]
    assert loader.mark() == "2021-06-01 00:00:00"
    # Order 3 lies on the mark, order 4 has no date and order 5 no lines, so nothing may be written.
    monkeypatch.setattr(staging.catalog, "append_rows", lambda *args: pytest.fail("wrote an empty increment"))
    assert loader.load_increment(header, detail, 2).isEmpty()


@pytest.mark.parametrize(
    "header,line,message",
    [
        ((2, 0, DAY, None, "1"), (2, 0, 1, 3, "1"), "customer_id: NOT NULL"),
        ((2, 0, DAY, 7, "1"), (2, 0, 40000, 3, "1"), "outside the SMALLINT range"),
        ((2, 0, "2021-13-01 00:00:00", 7, "1"), (2, 0, 1, 3, "1"), "as a timestamp"),
        ((2, 0, DAY, 7, "1"), (2, 0, 1, 3, "1,5"), "unit_price"),
    ],
)
def test_faulty_fact_rows_stop_the_load(spark, loader, header, line, message):
    loader.load_initial(*extracts(spark, [(1, 0, DAY, 7, "1")], [(1, 0, 1, 3, "1")]))
    with pytest.raises(Exception, match=message):
        loader.load_initial(*extracts(spark, [(1, 0, DAY, 7, "1"), header], [(1, 0, 1, 3, "1"), line]))
    assert [r.sales_order_id for r in loader.table(SALES_ORDER).collect()] == [1]


def test_faulty_customers_stop_the_load(spark, loader):
    file = spark.createDataFrame([(1, "x" * 201, "p")], "customer_id long, company_name string, sales_person string")
    with pytest.raises(Exception, match="longer than 200 characters"):
        loader.load_customers(file)
    with pytest.raises(MissingColumnError, match="sales_person"):
        loader.load_customers(file.drop("sales_person"))
    assert loader.table(CUSTOMER).isEmpty()


@pytest.mark.parametrize("text", ["2021", "2021-06", "2021-06-01 10:00:00+05:00", "2021-06-01T10:00:00Z", "10:00:00"])
def test_dates_of_another_form_are_refused(spark, text):
    with pytest.raises(Exception, match="cannot parse order_date"):
        spark.createDataFrame([(text,)], "d string").select(parse_timestamp("d", "order_date")).collect()


def sources(**tables):
    return SimpleNamespace(table=tables.__getitem__, **tables)


def test_quantity_out_of_range_is_counted_once(spark):
    header, detail = extracts(spark, [(1, 0, DAY, 7, "1")], [(1, 0, 40000, 3, "1")])
    customers = spark.createDataFrame([], "customer_id long, company_name string, sales_person string")
    products = spark.createDataFrame([], "product_id long, name string, product_category_id long")
    found = quality.check_constraints_of(
        sources(
            order_header=header,
            order_detail=detail,
            customer_snapshot=customers,
            product_master=products,
            product_category=products.select("product_category_id", "name"),
        )
    )
    assert [tuple(r) for r in found.where("violations > 0").collect()] == [("sales_order", "order_qty", "range", 1)]


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_orphan_keys(spark, monkeypatch, broadcast_ids):
    """Customer 1 and product 1 are known, from the stored dimension and from the file."""
    monkeypatch.setattr(quality, "BROADCAST_IDS", broadcast_ids)
    pairs = [(1, 1), (2, 1), (1, 2), (2, 2)]
    header, detail = extracts(
        spark, [(i, 0, DAY, c, "1") for i, (c, _) in enumerate(pairs)], [(i, 0, 1, p, "1") for i, (_, p) in enumerate(pairs)]
    )
    fact = sales_fact(header, detail, 0)
    ids = lambda column, *values: spark.createDataFrame([(v,) for v in values], f"{column} long")
    found = quality.fact_orphan_keys_of(
        fact,
        sources(
            staged_sales_order=fact.limit(0),
            order_header=header,
            order_detail=detail,
            staged_customer=ids("customer_id", 1),
            customer_snapshot=ids("customer_id"),
            staged_product=ids("product_id"),
            product_master=ids("product_id", 1),
        ),
    )
    assert {r.sales_order_id: r.missing for r in found.collect()} == {1: "customer", 2: "product", 3: "both"}


def test_jobs_hold_only_their_own_tables(spark, small_dir):
    loader, _ = staging.loader_for(spark, small_dir, "own", [CUSTOMER])
    assert [t.name for t in spark.catalog.listTables(loader.database)] == [CUSTOMER.name]


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
