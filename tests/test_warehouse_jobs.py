"""Jobs whose output is a report of our own design, checked against direct counts."""

from pyspark.sql import functions as F

from tests.compare import duck_rows
from tests.conftest import data_dir
from tillroll import jobs
from tillroll.plans import warehouse as W
from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL
from tillroll.plans.model import RetailModel


def test_data_tests_count_failures(spark):
    raw = data_dir("odd")
    got = {r["test_name"]: (r["failures"], r["passed"]) for r in jobs.run_data_tests(spark, raw).collect()}
    expected = {
        "customers_type_accepted": "SELECT COUNT(*) FROM C WHERE customer_type NOT IN ('private', 'wholesaler')",
        "customers_key_not_null": "SELECT COUNT(*) FROM C WHERE customer_id IS NULL",
        "purchases_customers": "SELECT COUNT(*) FROM P WHERE customer_id NOT IN (SELECT customer_id FROM C WHERE customer_id IS NOT NULL)",
        "invoices_products": "SELECT COUNT(*) FROM I WHERE product_id NOT IN (SELECT product_id FROM D WHERE product_id IS NOT NULL)",
        "invoices_amount_sign_matches_quantity": "SELECT COUNT(*) FROM I WHERE sign(line_total) * sign(quantity) < 0",
        "purchases_quantity_not_negative": "SELECT COUNT(*) FROM P WHERE quantity < 0",
    }
    for name, sql in expected.items():
        _, rows = duck_rows(CLEAN_TABLES_SQL + sql, raw)
        assert got[name] == (rows[0][0], rows[0][0] == 0), name
    assert got["purchases_key_unique"] == (0, True)


def test_refresh_layers_agree_with_the_jobs(spark):
    raw = data_dir("sf0.001")
    report = {(r["layer"], r["table_name"]): r["row_count"] for r in jobs.warehouse_refresh(spark, raw).collect()}
    m = RetailModel(spark, raw)
    assert report[("raw", "invoice_items")] == m.items_read.count()
    assert report[("raw", "customers")] == m.customers_read.count()
    assert report[("stage", "purchases_merged")] == jobs.merge_purchase_facts(spark, raw).count()
    assert report[("stage", "invoices_merged")] == jobs.merge_invoice_facts(spark, raw).count()
    assert report[("stage", "customers_history")] == W.snapshot_customers(m.customers_read).count()
    assert report[("mart", "customers")] == W.current_customers(m.customers_read).count()
    assert report[("tests", "failed_tests")] >= 1


def test_inferred_csv_types(spark):
    raw = data_dir("sf0.001")
    df = jobs.read_csv_inferred(spark, raw)
    types = dict(df.dtypes)
    assert types["invoice_id"] in ("int", "bigint") and types["quantity"] in ("int", "bigint")
    assert types["line_total"] == "double" and types["price_flag"] == "string"
    assert df.count() == RetailModel(spark, raw).invoices.count()
    assert df.where(F.col("price_flag").isNull()).count() == 0
