"""Each analysis job equals its DuckDB reference SQL on the test tables, including the odd ones."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tillroll import jobs
from tillroll.plans import analytics as A

CASES = {
    "top_customers_by_avg_check": A.TOP_CUSTOMERS_BY_AVG_CHECK_SQL,
    "top_customers_in_month": A.TOP_CUSTOMERS_IN_MONTH_SQL,
    "top_customers_every_month": A.TOP_CUSTOMERS_EVERY_MONTH_SQL,
    "customer_first_purchase": A.CUSTOMER_FIRST_PURCHASE_SQL,
    "cumulative_new_customers": A.CUMULATIVE_NEW_CUSTOMERS_SQL,
    "cohort_retention_matrix": A.COHORT_RETENTION_MATRIX_SQL,
    "monthly_active_customers": A.MONTHLY_ACTIVE_CUSTOMERS_SQL,
    "customer_revenue_totals": A.CUSTOMER_REVENUE_TOTALS_SQL,
    "monthly_revenue_share": A.MONTHLY_REVENUE_SHARE_SQL,
    "like_for_like_growth": A.LIKE_FOR_LIKE_GROWTH_SQL,
    "like_for_like_all_categories": A.LIKE_FOR_LIKE_ALL_CATEGORIES_SQL,
    "category_revenue_pivot": A.CATEGORY_REVENUE_PIVOT_SQL,
    "invoice_summary": A.INVOICE_SUMMARY_SQL,
    "top_percentile_products": A.TOP_PERCENTILE_PRODUCTS_SQL,
    "price_flag_summary": A.PRICE_FLAG_SUMMARY_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, tables):
    raw = data_dir(tables)
    assert_same_rows(getattr(jobs, name)(spark, raw), CASES[name], raw)
