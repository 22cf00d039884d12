"""Extracts delivered as comma-separated files load exactly like their Parquet copies."""

from __future__ import annotations

import pytest

from starload.operators.dims import customer_dim, product_dim
from starload.plans.warehouse import warehouse_fact_of
from starload.sources import Sources
from tests.compare import assert_same_rows
from tests.conftest import TABLES, data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(request, spark, tmp_path_factory):
    """(Parquet sources, CSV sources) of one test folder; the CSV copy is written here."""
    parquet = data_dir(request.param)
    csv = str(tmp_path_factory.mktemp(f"csv-{request.param}"))
    for t in TABLES:
        (
            spark.read.parquet(f"{parquet}/{t}.parquet")
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{csv}/{t}.csv")
        )
    return Sources(spark, parquet), Sources(spark, csv, fmt="csv")


def test_warehouse_fact_from_csv(both):
    parquet, csv = both
    assert_same_rows(warehouse_fact_of(csv), [tuple(r) for r in warehouse_fact_of(parquet).collect()])


def test_dimensions_from_csv(both):
    parquet, csv = both
    assert_same_rows(
        customer_dim(csv.customer_snapshot), [tuple(r) for r in customer_dim(parquet.customer_snapshot).collect()]
    )
    assert_same_rows(
        product_dim(csv.product_master, csv.product_category),
        [tuple(r) for r in product_dim(parquet.product_master, parquet.product_category).collect()],
    )
