"""Product suggestions on hand-made baskets, and demand forecasts on months that are known."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.functions.columns import fraction_digits
from tillroll.plans.baskets import suggest_products
from tillroll.plans.demand import forecast_errors, forecast_product_demand
from tillroll.plans.model import RetailModel


def test_fractions_that_doubles_confuse_keep_their_order(spark):
    n = 3_000_000_000
    assert (n - 1) / n == n / (n + 1)
    df = spark.createDataFrame([("less", n - 1, n), ("more", n, n + 1), ("same", 2 * n, 2 * n + 2)], "name string, p bigint, q bigint")
    got = {r.name: r.d for r in df.select("name", fraction_digits("p", "q").alias("d")).collect()}
    assert got["less"] < got["more"] == got["same"]


def test_suggestions_skip_what_was_bought_and_products_outside_the_catalogue(spark):
    day = dt.date(2015, 5, 1)
    baskets = {1: (7, [1, 2, 3]), 2: (8, [1]), 3: (9, [1, 2, 4]), 4: (9, [3, 5])}
    rows = [(i, p, day, c, 1) for i, (c, items) in baskets.items() for p in items]
    purchases = spark.createDataFrame(rows, "invoice_id bigint, product_id bigint, invoice_date date, customer_id bigint, quantity bigint")
    catalogue = spark.createDataFrame([(1,), (2,), (3,), (5,), (None,)], "product_id bigint")
    got = sorted(tuple(r) for r in suggest_products(purchases, catalogue, n=2).collect())
    # Customer 7 lacks only 5, customer 8 ranks 2 over 3, and customer 9 has everything in the catalogue.
    assert [r[:4] for r in got] == [(7, 1, 5, 3), (8, 1, 2, 1), (8, 2, 3, 1)]
    assert [r[4] for r in got] == pytest.approx([2.0, 4 / 3, 2 / 3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_repeating_the_month_before(spark, folder):
    model = RetailModel(spark, data_dir(folder))
    forecasts = forecast_product_demand(model.purchases_read, model.products_read, "2015-12")
    errors = forecast_errors(forecasts).first()
    assert errors.products == model.products.where("product_id IS NOT NULL").count()
    assert errors.forecast_error <= 0.8 * errors.naive_error
    assert forecasts.where("forecast_units IS NULL OR isnan(forecast_units) OR forecast_units < 0").count() == 0


def test_forecast_ignores_what_was_loaded_later(spark):
    model = RetailModel(spark, data_dir("sf0.001"))
    purchases = model.purchases_read
    changed = purchases.withColumn("quantity", F.when(F.month("load_at") == 12, 1000).otherwise(F.col("quantity"))).where(
        "load_at < '2015-12-01' OR load_at >= '2015-12-10'"
    )
    early = purchases.where("load_at < '2015-12-01'")
    late = changed.where("load_at >= '2015-12-01'")

    def forecasts(feed):
        return {r.product_id: r.forecast_units for r in forecast_product_demand(feed, model.products_read, "2015-12").collect()}

    assert forecasts(purchases) == forecasts(early.unionByName(late)) == forecasts(early)


def test_forecast_without_any_sales_is_zero(spark):
    model = RetailModel(spark, data_dir("sf0.001"))
    rows = forecast_product_demand(model.purchases_read.limit(0), model.products_read, "2015-12").collect()
    assert rows and all(tuple(r)[1:] == (0.0, 0, 0) for r in rows)


def test_forecast_job_returns_the_published_columns(spark):
    got = jobs.forecast_product_demand(spark, data_dir("sf0.001"))
    assert got.dtypes == [("product_id", "bigint"), ("forecast_units", "double"), ("actual_units", "bigint")]
    assert jobs.demand_forecast_errors(spark, data_dir("sf0.001")).count() == 1
