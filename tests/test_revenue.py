"""Revenue reports against their reference SQL."""

from __future__ import annotations

import pytest

from starload.plans import revenue
from tests.compare import assert_same_rows
from tests.conftest import duckdb_over

CASES = [
    (revenue.monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    (revenue.revenue_by_category, revenue.REVENUE_BY_CATEGORY_SQL),
    (revenue.revenue_by_parent_category, revenue.REVENUE_BY_PARENT_CATEGORY_SQL),
    (revenue.revenue_by_customer, revenue.REVENUE_BY_CUSTOMER_SQL),
    (revenue.top_products_by_revenue, revenue.TOP_PRODUCTS_BY_REVENUE_SQL),
    (revenue.top_customers_per_year, revenue.TOP_CUSTOMERS_PER_YEAR_SQL),
    (revenue.customer_order_summary, revenue.CUSTOMER_ORDER_SUMMARY_SQL),
    (revenue.running_monthly_revenue, revenue.RUNNING_MONTHLY_REVENUE_SQL),
    (revenue.year_over_year_revenue, revenue.YEAR_OVER_YEAR_REVENUE_SQL),
    (revenue.average_order_value_by_month, revenue.AVERAGE_ORDER_VALUE_BY_MONTH_SQL),
    (revenue.revenue_rollup_year_category, revenue.REVENUE_ROLLUP_YEAR_CATEGORY_SQL),
    (revenue.product_price_by_month, revenue.PRODUCT_PRICE_BY_MONTH_SQL),
    (revenue.product_rank_in_category, revenue.PRODUCT_RANK_IN_CATEGORY_SQL),
    (revenue.category_tree_paths, revenue.CATEGORY_TREE_PATHS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duckdb_over(path).execute(sql).fetchall())
