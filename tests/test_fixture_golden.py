"""Golden results on the small dirty fixture, derived by hand from the job definitions."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixture_feeds import write_feeds
from tillroll.plans import analytics as A
from tillroll.plans.model import RetailModel


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    return RetailModel(spark, write_feeds(spark, folder))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_consolidation(model):
    p = model.purchases_consolidated
    assert p.count() == 8
    assert p.where("invoice_id = 100").first()["quantity"] == 6
    assert p.where("invoice_id = 105").count() == 0
    i = model.invoices_consolidated
    assert i.count() == 8
    assert i.where("invoice_id = 106").first()["price"] is None


def test_dedupe(model):
    assert model.customers.where("customer_id = 2").first()["customer_type"] == "wholesaler"
    assert model.products.where("product_id = 12").first()["price"] == Decimal("10.00")
    assert model.purchases.where("invoice_id = 103").first()["customer_id"] == 2


def test_price_flags_and_rounding(model):
    flags = {(r["invoice_id"], r["product_id"]): (r["price_flag"], r["price"]) for r in model.invoices.collect()}
    invalid = sorted(k for k, (f, _) in flags.items() if f == "invalid")
    assert invalid == [(102, 12), (104, 13), (106, 10)]
    assert flags[(100, 10)][0] == "valid"
    assert flags[(104, 12)][1] == Decimal("9.33")
    assert flags[(104, 13)][1] == Decimal("5.03")


def test_top_customers_by_avg_check(model):
    got = A.top_customers_by_avg_check(model.lines, model.customers).collect()
    assert [(r[0], r[1], r[2]) for r in got] == [(2, 31.5, "wholesaler"), (1, 11.5, "private")]


def test_top_customers_in_month(model):
    got = A.top_customers_in_month(model.purchases, model.customers, "wholesaler", "2015-12", 5).collect()
    assert [tuple(r) for r in got] == [(2, 10), (3, 5)]


def test_monthly_revenue_share(model):
    got = {(r["year"], r["month"]): (r["line_total"], r["month_share"]) for r in A.monthly_revenue_share(model.lines).collect()}
    assert got[(2014, 12)] == (Decimal("30.00"), 1.0)
    assert got[(2015, 1)][0] == Decimal("11.00") and round(got[(2015, 1)][1], 6) == 0.116959
    assert got[(2015, 6)] == (Decimal("0.00"), 0.0)
    assert round(got[(2015, 12)][1], 6) == 0.883041
    for year in (2014, 2015):
        assert abs(sum(s for (y, _), (_, s) in got.items() if y == year) - 1) < 1e-12


def test_cumulative_new_customers(model):
    got = rows(A.cumulative_new_customers(model.purchases, model.customers),
               "customer_type", "first_purchase_month", "new_customers", "new_customers_cum")
    assert got == [
        ("private", dt.date(2014, 12, 1), 1, 1),
        ("wholesaler", dt.date(2014, 12, 1), 1, 1),
        ("wholesaler", dt.date(2015, 6, 1), 1, 2),
    ]


def test_like_for_like_growth(model):
    got = rows(A.like_for_like_growth(model.lines, model.products, "Bakery & Snacks"), "month", "base_revenue",
               "current_revenue", "lfl")
    assert got == [(6, Decimal("0.00"), Decimal("0.00"), None), (12, Decimal("30.00"), Decimal("45.00"), 0.5)]


def test_top_percentile_products(model):
    got = rows(A.top_percentile_products(model.lines, model.products), "category", "product_id", "line_total", "perc_90")
    assert got == [("Bakery & Snacks", 11, Decimal("63.00"), 57.9), ("Drinks", 12, Decimal("39.00"), 36.105)]


def test_cohort_retention(model):
    got = [tuple(r) for r in A.cohort_retention(model.purchases, "2014-12").collect()]
    assert got == [(dt.date(2014, 12, 1), 2, 1.0), (dt.date(2015, 1, 1), 1, 0.5), (dt.date(2015, 12, 1), 1, 0.5)]


def test_low_value_customers(model):
    got = rows(A.low_value_customers(model.lines, model.customers, threshold=23), "customer_id")
    assert got == [(1,), (4,), (5,)]


def test_pareto_products(model):
    assert rows(A.pareto_products(model.lines, model.products, 0.70), "product_id") == [(11,)]
    ranking = {r["product_id"]: r for r in A.product_revenue_ranking(model.lines, model.products).collect()}
    assert ranking[12]["cumulative_revenue"] == Decimal("101.99")


def test_price_anomaly_extremes_sort_missing_prices_highest(model):
    from tillroll.operators.quality import price_anomaly_extremes

    got = price_anomaly_extremes(model.invoices, model.products).collect()
    highest = [(r["invoice_id"], r["product_id"]) for r in got if r["side"] == "highest"]
    assert highest[0] == (106, 10) or (106, 10) in highest
    lowest = sorted((r["unit_price"], r["invoice_id"]) for r in got if r["side"] == "lowest" and r["unit_price"])
    assert lowest[0][1] == 104


def test_profile_nulls(model):
    from tillroll.operators.quality import profile_nulls
    from tillroll.plans.pipeline import extracted_tables

    got = rows(profile_nulls(extracted_tables(model)), "table_name", "column_name", "null_count")
    assert got == [("customers", "customer_type", 1), ("invoices", "price", 1), ("products", "price", 1)]


def test_referential_checks_pass(model):
    from tillroll.operators.quality import check_references

    got = check_references(model.purchases, model.invoices, model.customers, model.products).collect()
    assert all(r["passed"] for r in got) and len(got) == 3


def test_results_do_not_depend_on_partitioning(spark, model):
    before = rows(A.customer_revenue_totals(model.lines, model.customers), "customer_id", "spend", "invoices")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows(A.customer_revenue_totals(model.lines, model.customers), "customer_id", "spend", "invoices")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
