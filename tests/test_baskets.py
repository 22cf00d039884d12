"""Products bought together, against reference SQL and a brute-force count."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from starload.plans import baskets
from starload.schemas import SALES_ORDER
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duckdb_over


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_pairs_match_reference_sql(spark, name):
    path = data_dir(name)
    got = baskets.product_pairs_in_orders(spark, path)
    assert_same_rows(got, duckdb_over(path).execute(baskets.PRODUCT_PAIRS_IN_ORDERS_SQL).fetchall())


@pytest.mark.parametrize("split_products", [baskets.SPLIT_PRODUCTS, 2, 1])
def test_pairs_match_brute_force(spark, split_products):
    """Small split sizes force big orders through the sliced self-join."""
    day = dt.datetime(2023, 1, 1)
    price = Decimal("1.0000")
    # order id -> product ids of its lines; repeats, a null product and a one-line order.
    orders = {
        1: [10, 20, 30, 10],
        2: [10, 20],
        3: [20, 10, 30, 30],
        4: [30, 10],
        5: [40, None],
        6: [20, 30],
        7: [50],
    }
    rows = [(o, day, 1, p, price, 1, price, price) for o, ps in orders.items() for p in ps]
    fact = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dtype}" for f in SALES_ORDER.fields))
    counted = Counter()
    for ps in orders.values():
        for a, b in combinations(sorted({p for p in ps if p is not None}), 2):
            counted[(a, b)] += 1
    want = [(a, b, n) for (a, b), n in counted.items() if n >= baskets.MIN_ORDERS]
    assert want, "the example must hold a frequent pair"
    assert_same_rows(baskets.product_pairs_of(fact, split_products=split_products), want)
