"""Facts survive restarts and late deliveries, exports keep every character, and reports agree with each other."""

from datetime import date, datetime

import pytest

from tests.conftest import FEEDS, data_dir
from tillroll import jobs
from tillroll.operators.quality import price_anomaly_extremes
from tillroll.plans import warehouse as W
from tillroll.sources.text import read_csv_typed, write_csv

ITEM = "invoice_id bigint, product_id bigint, quantity bigint, line_total decimal(18,2), row_seq bigint, load_at timestamp"


def items(spark, *rows):
    return spark.createDataFrame([(i, 1, q, None, n, datetime(2015, 1, d, 12)) for n, (i, q, d) in enumerate(rows)], ITEM)


def merged(spark, table):
    return {(r.invoice_id, r.quantity, r.load_date) for r in W.merged_facts(spark, table).collect()}


def test_second_delivery_and_missing_day_are_merged(spark, scratch):
    table, rows = f"{scratch}/merged", [(1, 5, 3)]
    W.merge_pending(W.invoice_batches(items(spark, *rows)), table)
    rows.append((2, 7, 3))  # the same day again
    W.merge_pending(W.invoice_batches(items(spark, *rows)), table)
    rows.append((3, 9, 2))  # an earlier day, late
    W.merge_pending(W.invoice_batches(items(spark, *rows)), table)
    assert merged(spark, table) == {(1, 5, date(2015, 1, 3)), (2, 7, date(2015, 1, 3)), (3, 9, date(2015, 1, 2))}


def test_delivery_that_is_repeated_counts_once(spark, scratch):
    feeds = {"invoice_items": items(spark, (1, 4, 3))}
    W.replace_delivery(feeds, scratch, "a")
    again = W.replace_delivery(feeds, scratch, "a")["invoice_items"]
    assert [r.quantity for r in again.collect()] == [4]
    both = W.replace_delivery({"invoice_items": items(spark, (2, 6, 3))}, scratch, "b")["invoice_items"]
    assert sorted(r.quantity for r in both.collect()) == [4, 6]


def test_export_keeps_spaces(spark, scratch):
    df = spark.createDataFrame(list(enumerate([" a ", "  ", "", None, '"x", \n'])), "i int, t string")
    write_csv(df, f"{scratch}/csv")
    assert sorted(map(str, read_csv_typed(spark, f"{scratch}/csv", df.schema).collect())) == sorted(map(str, df.collect()))


def test_equal_unit_prices_tie(spark):
    flagged = spark.createDataFrame(
        [(1, 1, -3, -0.30, "invalid"), (2, 1, -1, -0.10, "invalid"), (3, 1, 3, 0.30, "invalid"), (4, 1, 1, 0.10, "invalid")],
        "invoice_id long, product_id long, quantity long, t double, price_flag string",
    ).selectExpr("*", "CAST(t AS decimal(18,2)) AS line_total")
    products = spark.createDataFrame([(1, 1.0)], "product_id long, price double")
    found = {(r.side, r.invoice_id) for r in price_anomaly_extremes(flagged, products, 1).collect()}
    assert found == {("lowest", 1), ("highest", 1)}


def test_related_reports_agree(spark):
    raw = data_dir("sf0.001")
    cohort = {(r.invoice_month, r.active_customers, r.retention) for r in jobs.cohort_retention(spark, raw).collect()}
    matrix = jobs.cohort_retention_matrix(spark, raw).where("cohort_month = DATE '2014-12-01'").collect()
    assert cohort == {(r.invoice_month, r.active_customers, r.retention) for r in matrix}
    low = {r.customer_id for r in jobs.low_value_customers(spark, raw).collect()}
    assert low == {r.customer_id for r in jobs.customer_revenue_totals(spark, raw).where("spend <= 20000").collect()}
    ranking = jobs.product_revenue_ranking(spark, raw).collect()
    total = sum(r.revenue for r in ranking)
    for r in ranking:
        assert r.cumulative_revenue == sum(x.revenue for x in ranking if x.revenue >= r.revenue)
    top = {r.product_id for r in ranking if r.cumulative_revenue * 100 <= 70 * total}
    assert {r.product_id for r in jobs.pareto_products(spark, raw).collect()} == top


@pytest.mark.parametrize(
    "job", [jobs.merge_invoice_facts, jobs.merge_purchase_facts, jobs.append_raw_load, jobs.build_star_mart, jobs.warehouse_refresh],
    ids=lambda f: f.__name__,
)
def test_empty_feeds(spark, scratch, job):
    for feed in FEEDS:
        spark.read.parquet(f"{data_dir('sf0.001')}/{feed}.parquet").limit(0).write.parquet(f"{scratch}/{feed}.parquet")
    job(spark, scratch).collect()
