"""Customer and data-quality reports against their reference SQL."""

from __future__ import annotations

import pytest

from starload.plans import customers, quality
from tests.compare import assert_same_rows
from tests.conftest import duckdb_over

CASES = [
    (customers.customer_current_view, customers.CUSTOMER_CURRENT_VIEW_SQL),
    (customers.customers_without_orders, customers.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (customers.revenue_by_sales_person, customers.REVENUE_BY_SALES_PERSON_SQL),
    (customers.sales_person_portfolio, customers.SALES_PERSON_PORTFOLIO_SQL),
    (customers.repeat_purchase_gaps, customers.REPEAT_PURCHASE_GAPS_SQL),
    (customers.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    (quality.orphan_detail_lines, quality.ORPHAN_DETAIL_LINES_SQL),
    (quality.headers_without_lines, quality.HEADERS_WITHOUT_LINES_SQL),
    (quality.products_without_category, quality.PRODUCTS_WITHOUT_CATEGORY_SQL),
    (quality.customer_attribute_changes, quality.CUSTOMER_ATTRIBUTE_CHANGES_SQL),
    (quality.reused_order_ids, quality.REUSED_ORDER_IDS_SQL),
    (quality.duplicate_copies, quality.DUPLICATE_COPIES_SQL),
    (quality.surplus_fact_copies, quality.SURPLUS_FACT_COPIES_SQL),
    (quality.missing_value_profile, quality.MISSING_VALUE_PROFILE_SQL),
    (quality.tax_overcount_by_order, quality.TAX_OVERCOUNT_BY_ORDER_SQL),
    (quality.detail_fanout_orders, quality.DETAIL_FANOUT_ORDERS_SQL),
    (quality.new_rows_not_stored, quality.NEW_ROWS_NOT_STORED_SQL),
    (quality.company_name_variants, quality.COMPANY_NAME_VARIANTS_SQL),
    (quality.subtotal_mismatch_orders, quality.SUBTOTAL_MISMATCH_ORDERS_SQL),
    (quality.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    (quality.fact_orphan_keys, quality.FACT_ORPHAN_KEYS_SQL),
    (quality.shipping_delay_by_method, quality.SHIPPING_DELAY_BY_METHOD_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duckdb_over(path).execute(sql).fetchall())
