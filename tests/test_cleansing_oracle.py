"""Readers, consolidation, deduplication and quality checks equal their DuckDB reference SQL."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import consolidate, dedupe, quality
from tillroll.sources import feeds

CASES = {
    "read_customers": feeds.READ_CUSTOMERS_SQL,
    "read_products": feeds.READ_PRODUCTS_SQL,
    "read_purchases": feeds.READ_PURCHASES_SQL,
    "read_invoice_items": feeds.READ_INVOICE_ITEMS_SQL,
    "consolidate_purchases": consolidate.CONSOLIDATE_PURCHASES_SQL,
    "consolidate_invoices": consolidate.CONSOLIDATE_INVOICES_SQL,
    "dropped_rows_report": consolidate.DROPPED_ROWS_REPORT_SQL,
    "dedupe_customers": dedupe.DEDUPE_CUSTOMERS_SQL,
    "dedupe_products": dedupe.DEDUPE_PRODUCTS_SQL,
    "dedupe_purchases": dedupe.DEDUPE_PURCHASES_SQL,
    "shape_clean_tables": dedupe.SHAPE_CLEAN_TABLES_SQL,
    "flag_price_anomalies": quality.FLAG_PRICE_ANOMALIES_SQL,
    "check_not_empty": quality.CHECK_NOT_EMPTY_SQL,
    "profile_nulls": quality.PROFILE_NULLS_SQL,
    "find_duplicate_keys": quality.FIND_DUPLICATE_KEYS_SQL,
    "find_duplicate_rows": quality.FIND_DUPLICATE_ROWS_SQL,
    "price_anomaly_extremes": quality.PRICE_ANOMALY_EXTREMES_SQL,
    "find_orphans": quality.FIND_ORPHANS_SQL,
    "check_references": quality.CHECK_REFERENCES_SQL,
    "check_constraints": quality.CHECK_CONSTRAINTS_SQL,
    "late_arrivals": quality.LATE_ARRIVALS_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, tables):
    raw = data_dir(tables)
    assert_same_rows(getattr(jobs, name)(spark, raw), CASES[name], raw)
