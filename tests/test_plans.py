"""Physical plan properties: no Python in batch jobs, pruned scans."""

import contextlib
import io

import pytest

from tests.conftest import data_dir
from tillroll import jobs

BATCH_JOBS = [
    "flag_price_anomalies",
    "check_constraints",
    "top_customers_by_avg_check",
    "monthly_revenue_share",
    "cumulative_new_customers",
    "top_percentile_products",
    "cohort_retention_matrix",
    "low_value_customers",
    "pareto_products",
    "top_customers_every_month",
    "invoice_summary",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_run_without_python(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_note_column_is_never_read(spark):
    plan = plan_text(jobs.consolidate_invoices(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("note" not in line for line in schemas)


def test_top_customers_in_month_is_a_top_n_plan(spark):
    plan = plan_text(jobs.top_customers_in_month(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_sales_cube_never_deals_out_every_value_of_every_group(spark):
    """Invoices and customers are counted where they are, so no shuffle holds them once per group."""
    from tillroll.plans import cube

    lines = spark.sql(
        "SELECT id AS product_id, id % 7 AS customer_id, id % 50 AS invoice_id, DATE '2020-01-31' + CAST(id % 90 AS INT) AS invoice_date,"
        " 1L AS quantity, CAST(2 AS DECIMAL(28,2)) AS line_total FROM range(300)"
    )
    products = spark.sql("SELECT id AS product_id, IF(id % 9 = 0, NULL, id % 4 || '') AS category FROM range(250)")
    customers = spark.sql("SELECT id AS customer_id, id % 2 || '' AS customer_type FROM range(5)")
    made = cube.sales_cube(lines, products, customers)
    plan = made._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert dealt and not any("all_months" in line and ("invoice_id" in line or "customer_id" in line) for line in dealt)
    total = made.where("all_months AND all_categories AND all_types").first()
    assert (total.lines, total.invoices, total.customers) == (300, 50, 7)


def test_load_days_are_shuffled_once(spark):
    from tillroll.plans import warehouse

    purchases = spark.sql(
        "SELECT id AS invoice_id, id % 3 AS product_id, DATE '2020-01-01' + CAST(id AS INT) AS invoice_date, id % 2 AS customer_id,"
        " id AS quantity, timestamp_seconds(id * 86400) AS load_at FROM range(9)"
    )
    plan = warehouse.purchase_batches(purchases)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
