"""Units that each product is likely to sell in a month, for ordering stock, and how far such forecasts were off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start
from tillroll.operators.consolidate import consolidate_purchases
from tillroll.operators.dedupe import dedupe_products, dedupe_purchases
from tillroll.session import materialize

#: Months of sales behind a product's share of all units, and behind the level of sales before a month.
SHARE_MONTHS = 24
LEVEL_MONTHS = 3


def _monthly_units(purchases: DataFrame) -> DataFrame:
    """Clean purchases of a feed, summed up per product and month."""
    clean = dedupe_purchases(consolidate_purchases(purchases))
    return clean.groupBy("product_id", month_start("invoice_date").alias("month")).agg(F.sum("quantity").alias("units"))


def _units_between(month: dt.date, start: int, end: int) -> Column:
    """Units of the months from ``start`` up to but not including ``end``, counted from ``month``."""
    first, last = (F.add_months(F.lit(month), m) for m in (start, end))
    return F.coalesce(F.sum(F.when((F.col("month") >= first) & (F.col("month") < last), F.col("units"))), F.lit(0))


def forecast_product_demand(purchases: DataFrame, products: DataFrame, month: str) -> DataFrame:
    """Units expected per catalogue product in ``month`` (YYYY-MM), from what was known when the month began.

    ``purchases`` and ``products`` are the feeds as read.  All sales of the month are expected at the level of the last
    three months, raised or lowered as a year earlier (not at all without sales back then).  A product gets its share
    of the units of the last two years: one month of one product is mostly chance, two years are less so.  A product
    without sales, or with more returns than sales, is expected to sell nothing.

    Beside the forecast stand ``actual_units``, by all that is known now, and ``naive_units``, those of the month before.
    """
    first = dt.date.fromisoformat(f"{month}-01")
    known = purchases.where(F.col("load_at") < F.lit(f"{first}T00:00:00Z").cast("timestamp"))
    history = materialize(_monthly_units(known))
    total = history.agg(
        _units_between(first, -SHARE_MONTHS, 0).alias("shared"),
        _units_between(first, -LEVEL_MONTHS, 0).alias("level"),
        _units_between(first, -12, -11).alias("year_ago"),
        _units_between(first, -12 - LEVEL_MONTHS, -12).alias("level_year_ago"),
    ).first()
    season = total.year_ago / total.level_year_ago if total.year_ago > 0 and total.level_year_ago > 0 else 1 / LEVEL_MONTHS
    per_unit = max(total.level, 0) * season / total.shared if total.shared > 0 else 0.0

    expected = history.groupBy("product_id").agg((_units_between(first, -SHARE_MONTHS, 0) * per_unit).alias("_expected"))
    sold = (
        _monthly_units(purchases)
        .groupBy("product_id")
        .agg(_units_between(first, 0, 1).alias("_actual"), _units_between(first, -1, 0).alias("_naive"))
    )
    catalogue = dedupe_products(products).select("product_id").where("product_id IS NOT NULL")
    return catalogue.join(expected, "product_id", "left").join(sold, "product_id", "left").select(
        "product_id",
        F.greatest(F.coalesce("_expected", F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
        F.coalesce("_actual", F.lit(0)).cast("bigint").alias("actual_units"),
        F.coalesce("_naive", F.lit(0)).cast("bigint").alias("naive_units"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: units sold, and by how many units the forecast and the naive one were off, over all products."""

    def off(forecast: str) -> Column:
        return F.coalesce(F.sum(F.abs(F.col(forecast) - F.col("actual_units"))), F.lit(0)).cast("double")

    return forecasts.agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("actual_units"), F.lit(0)).alias("actual_units"),
        off("forecast_units").alias("forecast_error"),
        off("naive_units").alias("naive_error"),
    )
