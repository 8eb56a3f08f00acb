"""Declared output column types of the jobs."""

import pytest

from tests.conftest import data_dir
from tillroll import jobs

SCHEMAS = {
    "read_products": "product_id bigint, item string, category string, price decimal(18,2), row_seq bigint, load_at timestamp",
    "read_purchases": "invoice_id bigint, invoice_date date, customer_id bigint, product_id bigint, quantity bigint, row_seq bigint, load_at timestamp",
    "consolidate_invoices": "invoice_id bigint, product_id bigint, quantity bigint, line_total decimal(28,2), price double",
    "flag_price_anomalies": "invoice_id bigint, product_id bigint, quantity bigint, line_total decimal(28,2), price decimal(10,2), price_flag string",
    "find_duplicate_keys": "table_name string, id1 bigint, id2 bigint, row_count bigint",
    "price_anomaly_extremes": "side string, invoice_id bigint, product_id bigint, unit_price double, list_price decimal(18,2)",
    "check_references": "check_name string, orphan_count bigint, passed boolean",
    "top_customers_by_avg_check": "customer_id bigint, avg_check double, customer_type string",
    "monthly_revenue_share": "year int, month int, line_total decimal(38,2), month_share double",
    "cumulative_new_customers": "customer_type string, first_purchase_month date, new_customers bigint, new_customers_cum bigint",
    "like_for_like_growth": "month int, base_revenue decimal(38,2), current_revenue decimal(38,2), lfl double",
    "top_percentile_products": "category string, product_id bigint, line_total decimal(38,2), perc_90 double",
    "cohort_retention": "invoice_month date, active_customers bigint, retention double",
    "top_customers_every_month": "customer_type string, month date, rank int, customer_id bigint, quantity bigint",
    "product_revenue_ranking": "product_id bigint, revenue decimal(38,2), cumulative_revenue decimal(38,2), cumulative_share double",
    "snapshot_customers": "customer_id bigint, version int, customer_type string, valid_from timestamp, valid_to timestamp, is_current boolean",
    "unify_facts": "invoice_id bigint, product_id bigint, invoice_date date, customer_id bigint, purchase_quantity bigint, invoice_quantity bigint, line_total decimal(28,2), price decimal(10,2), price_flag string",
    "approx_category_percentile": "category string, products bigint, perc_90_est decimal(38,2)",
    "approx_monthly_active_customers": "month date, active_customers_est double",
}


def _parse(spec: str) -> list[tuple[str, str]]:
    out = []
    for part in spec.split(", "):
        name, typ = part.split(" ", 1)
        out.append((name, typ))
    return out


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_output_types(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert df.dtypes == _parse(SCHEMAS[name])
