"""Business analyses over the clean model.

Every function takes clean tables (see ``tillroll.plans.model``) and returns
a lazy DataFrame.  "Lines" are invoice lines joined to their purchase on
(invoice_id, product_id).  Two revenue measures exist side by side, as in the
source reports: the invoiced ``line_total`` and the rounded unit ``price``
times invoiced quantity.  Money is summed as exact decimals; ratios are
doubles.

Scale notes: aggregations pre-aggregate on the map side; distinct counts are
written as two-level aggregations; order statistics over products use
``tillroll.operators.ranking`` instead of whole-table windows; top-k results
are ``TakeOrderedAndProject`` plans, joined to dimensions only after the cut.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start, safe_ratio
from tillroll.operators.heavy_hitters import heavy_hitters
from tillroll.operators.joins import attach_to_few
from tillroll.operators.ranking import cumulative_by_value, exact_percentile, top_k_per_group
from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE
from tillroll.session import materialize
from tillroll.sources.specs import CUSTOMER_TYPES

MONEY_SUM = "decimal(38,2)"


def _month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """'YYYY-MM' to the first day of that month and of the next."""
    year, mon = (int(x) for x in month.split("-")[:2])
    start = dt.date(year, mon, 1)
    end = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def _revenue(c_price: str = "price", c_qty: str = "quantity") -> Column:
    """Rounded unit price times invoiced quantity; NULL when the price is missing."""
    return F.col(c_price) * F.col(c_qty).cast("decimal(20,0)")


# ---------------------------------------------------------------- customers


def top_customers_by_avg_check(
    lines: DataFrame, customers: DataFrame, n: int = 10, units_above: int = 5, units_below: int = 100
) -> DataFrame:
    """Top n customers by average invoice value, among those with units_above < units < units_below.

    avg_check is a customer's line_total over lines divided by its number of
    distinct invoices; units is the invoiced quantity.  Ties go to the smaller
    customer_id.  The customer type is looked up only for the n winners.
    """
    per_invoice = lines.groupBy("customer_id", "invoice_id").agg(
        F.sum("quantity").alias("_units"), F.sum("line_total").alias("_total")
    )
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.sum("_units").alias("units"), F.sum("_total").alias("total"), F.count(F.lit(1)).alias("invoices")
    )
    # Average in cents from integer cents: equal averages give equal doubles, so ties stay ties.
    avg_cents = (F.col("total") * 100).cast("double") / F.col("invoices").cast("double")
    top = (
        per_customer.where((F.col("units") > units_above) & (F.col("units") < units_below))
        .select("customer_id", avg_cents.alias("_avg_cents"))
        .orderBy(F.desc("_avg_cents"), F.asc("customer_id"))
        .limit(n)
    )
    typed = attach_to_few(top, customers.select("customer_id", "customer_type"), "customer_id")
    return typed.select(
        "customer_id", (F.col("_avg_cents") / 100).alias("avg_check"), "customer_type"
    ).orderBy(F.desc("avg_check"), "customer_id")


def top_customers_in_month(
    purchases: DataFrame, customers: DataFrame, customer_type: str = "wholesaler", month: str = "2015-12", n: int = 5
) -> DataFrame:
    """Top n customers of one type (matched exactly as stored) by purchased units in one month."""
    start, end = _month_bounds(month)
    units = (
        purchases.where((F.col("invoice_date") >= F.lit(start)) & (F.col("invoice_date") < F.lit(end)))
        .groupBy("customer_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    of_type = customers.where(F.col("customer_type") == customer_type).select("customer_id")
    return (
        units.join(of_type, "customer_id", "left_semi")
        .orderBy(F.desc("quantity"), F.asc("customer_id"))
        .limit(n)
    )


def top_customers_every_month(
    purchases: DataFrame, customers: DataFrame, k: int = 5, types: tuple[str, ...] = CUSTOMER_TYPES
) -> DataFrame:
    """The k customers with the most purchased units per (customer type, calendar month), ranked 1..k."""
    units = purchases.groupBy("customer_id", month_start("invoice_date").alias("month")).agg(
        F.sum("quantity").alias("quantity")
    )
    typed = customers.where(F.col("customer_type").isin(*types)).select("customer_id", "customer_type")
    ranked = top_k_per_group(
        units.join(typed, "customer_id"),
        ["customer_type", "month"],
        [F.desc("quantity"), F.asc("customer_id")],
        k,
        spread_col="customer_id",
    )
    return ranked.select("customer_type", "month", F.col("rank").cast("int"), "customer_id", "quantity")


def customer_first_purchase(purchases: DataFrame) -> DataFrame:
    """Each buying customer's first purchase date and month, and number of distinct invoices."""
    per_invoice = purchases.groupBy("customer_id", "invoice_id").agg(F.min("invoice_date").alias("_first"))
    return per_invoice.groupBy("customer_id").agg(
        F.min("_first").alias("first_purchase_date"),
        month_start(F.min("_first")).alias("first_purchase_month"),
        F.count(F.lit(1)).alias("invoices"),
    )


def cumulative_new_customers(
    purchases: DataFrame, customers: DataFrame, types: tuple[str, ...] = CUSTOMER_TYPES
) -> DataFrame:
    """New customers per type and first-purchase month, with a running total per type.

    Customers whose type is not exactly one of ``types`` drop out; months
    without new customers are absent.
    """
    first = purchases.groupBy("customer_id").agg(month_start(F.min("invoice_date")).alias("first_purchase_month"))
    typed = customers.where(F.col("customer_type").isin(*types)).select("customer_id", "customer_type")
    counts = (
        first.join(typed, "customer_id")
        .groupBy("customer_type", "first_purchase_month")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    # One row per (type, month): the window holds a type's months, never customers.
    running = Window.partitionBy("customer_type").orderBy("first_purchase_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumn("new_customers_cum", F.sum("new_customers").over(running))


def _active_months(purchases: DataFrame) -> DataFrame:
    """Distinct (customer_id, invoice_month) with the customer's cohort month (first active month)."""
    active = purchases.select("customer_id", month_start("invoice_date").alias("invoice_month")).distinct()
    # Partitioned by customer over distinct months: a window holds at most one row per month.
    cohort = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    return active.withColumn("cohort_month", cohort)


def _round2(num: Column, den: Column) -> Column:
    """num / den rounded to two decimals, halves up, as a double."""
    return F.round(num.cast("decimal(20,0)") / den.cast("decimal(20,0)"), 2).cast("double")


def customer_flows(purchases: DataFrame) -> DataFrame:
    """Active customers per month: new, kept from the month before, or returned; and those lost since the month before.

    A customer brings one row per active month, whose neighbours tell what the customer is in that month and whether
    the next one counts a loss.
    """
    active = purchases.select("customer_id", month_start("invoice_date").alias("month")).distinct()
    own = Window.partitionBy("customer_id").orderBy("month")
    near = active.select(
        "month", F.add_months("month", 1).alias("_next"), F.lag("month").over(own).alias("_before"), F.lead("month").over(own).alias("_after")
    )
    follows = F.add_months("_before", 1) == F.col("month")
    kind = F.when(F.col("_before").isNull(), "new").when(follows, "kept").otherwise("returned")
    leaves = F.coalesce(F.col("_after") != F.col("_next"), F.lit(True))
    events = near.select(
        F.explode(F.array(
            F.struct("month", kind.alias("kind")), F.struct(F.col("_next").alias("month"), F.when(leaves, "lost").alias("kind"))
        )).alias("e")
    ).select("e.*")
    counts = events.where("kind IS NOT NULL").groupBy("month").agg(
        F.count_if(F.col("kind") != "lost").alias("active_customers"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_customers") for k in ("new", "kept", "returned", "lost")],
    )
    # One row per month.  Nobody is lost after the last month with purchases.
    last = F.max(F.when(F.col("active_customers") > 0, F.col("month"))).over(Window.partitionBy())
    return counts.withColumn("_last", last).where("month <= _last").drop("_last")


def cohort_retention(purchases: DataFrame, cohort: str = "2014-12") -> DataFrame:
    """Active customers per month among those whose first purchase fell in the cohort month.

    retention is relative to the busiest month; inactive months are absent.
    """
    start, _ = _month_bounds(cohort)
    one = cohort_retention_matrix(purchases).where(F.col("cohort_month") == F.lit(start))
    return one.select("invoice_month", "active_customers", "retention").orderBy("invoice_month")


def cohort_retention_matrix(purchases: DataFrame) -> DataFrame:
    """Retention of every first-purchase cohort across its active months, in one pass."""
    counts = (
        _active_months(purchases)
        .groupBy("cohort_month", "invoice_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every cohort member is active in the cohort month, so its count is the cohort size and the maximum;
    # a cohort's window holds one row per month.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "invoice_month",
        size.alias("cohort_size"),
        "active_customers",
        _round2(F.col("active_customers"), size).alias("retention"),
    )


def monthly_active_customers(purchases: DataFrame) -> DataFrame:
    """Distinct buying customers, distinct invoices and units per calendar month, exactly."""
    p = purchases.withColumn("month", month_start("invoice_date"))
    customers = p.select("month", "customer_id").distinct().groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    invoices = (
        p.groupBy("month", "invoice_id")
        .agg(F.sum("quantity").alias("_units"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("_units").alias("units"))
    )
    return customers.join(invoices, "month").select("month", "active_customers", "invoices", "units")


def approx_monthly_active_customers(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month with HyperLogLog++ (relative std. error ``rsd``).

    One pre-aggregated pass with a fixed-size sketch per month and task: the
    memory does not grow with the number of customers.
    """
    return purchases.groupBy(month_start("invoice_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_est")
    )


def low_value_customers(lines: DataFrame, customers: DataFrame, threshold: float = 20000) -> DataFrame:
    """Dimension customers whose spend (rounded price x quantity) does not exceed ``threshold``.

    Customers who never bought, and a NULL-id customer row, are included;
    spend exactly at the threshold stays.
    """
    spend = lines.groupBy("customer_id").agg(F.sum(_revenue()).alias("spend"))
    high = spend.where(F.col("spend") > F.lit(Decimal(str(threshold)))).select("customer_id")
    return customers.join(high, "customer_id", "left_anti").select("customer_id", "customer_type")


def customer_revenue_totals(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend and distinct invoices per dimension customer; 0 for customers who never bought."""
    per_invoice = lines.groupBy("customer_id", "invoice_id").agg(F.sum(_revenue()).alias("_spend"))
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.sum("_spend").alias("_spend"), F.count(F.lit(1)).alias("_invoices")
    )
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "customer_type",
        F.coalesce(F.col("_spend"), F.lit(Decimal("0.00"))).cast(MONEY_SUM).alias("spend"),
        F.coalesce(F.col("_invoices"), F.lit(0).cast("bigint")).alias("invoices"),
    )


# ---------------------------------------------------------------- revenue by time


def monthly_revenue_share(lines: DataFrame) -> DataFrame:
    """line_total per calendar month and its fraction of the year's line_total (NULL for a zero year)."""
    monthly = lines.groupBy(
        F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(F.sum("line_total").cast(MONEY_SUM).alias("line_total"))
    return with_year_share(monthly)


def with_year_share(monthly: DataFrame) -> DataFrame:
    """Adds month_share: a month's line_total over its year's (NULL for a zero year).

    The monthly table has at most twelve rows per year, so the window is small.
    """
    year_total = F.sum("line_total").over(Window.partitionBy("year"))
    return monthly.withColumn("month_share", safe_ratio(F.col("line_total"), year_total))


def _year_sums(years: dict[str, int]) -> list[Column]:
    year = F.year("invoice_date")
    return [
        F.coalesce(F.sum(F.when(year == y, F.col("line_total"))), F.lit(Decimal("0.00"))).cast(MONEY_SUM).alias(name)
        for name, y in years.items()
    ]


def _lfl(frame: DataFrame) -> DataFrame:
    return frame.withColumn(
        "lfl", safe_ratio(F.col("current_revenue"), F.col("base_revenue")) - F.lit(1.0)
    )


def like_for_like_growth(
    lines: DataFrame, products: DataFrame, category: str = "Bakery", base: int = 2014, current: int = 2015
) -> DataFrame:
    """Monthly line_total of one category in a base and a current year, and current / base - 1.

    A month appears when the category sold in that month number in any year;
    a missing year counts as 0 and a zero base gives a NULL growth.
    """
    in_category = products.where(F.col("category") == category).select("product_id")
    monthly = (
        lines.join(in_category, "product_id", "left_semi")
        .groupBy(F.month("invoice_date").alias("month"))
        .agg(*_year_sums({"base_revenue": base, "current_revenue": current}))
    )
    return _lfl(monthly)


def like_for_like_all_categories(
    lines: DataFrame, products: DataFrame, base: int = 2014, current: int = 2015
) -> DataFrame:
    """``like_for_like_growth`` for every non-NULL category at once."""
    cats = products.where(F.col("category").isNotNull()).select("product_id", "category")
    monthly = (
        lines.join(cats, "product_id")
        .groupBy("category", F.month("invoice_date").alias("month"))
        .agg(*_year_sums({"base_revenue": base, "current_revenue": current}))
    )
    return _lfl(monthly)


def category_revenue_pivot(lines: DataFrame, products: DataFrame, years: tuple[int, ...] = (2014, 2015)) -> DataFrame:
    """Month-by-year line_total per category (NULL category its own group); 0 where a year has none."""
    cats = products.where(F.col("product_id").isNotNull()).select("product_id", "category")
    return (
        lines.join(cats, "product_id")
        .groupBy("category", F.month("invoice_date").alias("month"))
        .agg(*_year_sums({f"revenue_{y}": y for y in years}))
    )


def invoice_summary(lines: DataFrame) -> DataFrame:
    """Per invoice with lines: latest date, its customer (greatest on ties), line count, units, amount."""
    latest = F.max(F.struct("invoice_date", "customer_id"))
    return lines.groupBy("invoice_id").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").cast(MONEY_SUM).alias("amount"),
    ).select(
        "invoice_id",
        F.col("_latest.invoice_date").alias("invoice_date"),
        F.col("_latest.customer_id").alias("customer_id"),
        "lines",
        "units",
        "amount",
    )


# ---------------------------------------------------------------- products


def _product_line_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """line_total per product with a non-NULL category."""
    cats = products.where(F.col("category").isNotNull()).select("product_id", "category")
    return (
        lines.join(cats, "product_id")
        .groupBy("category", "product_id")
        .agg(F.sum("line_total").cast(MONEY_SUM).alias("line_total"))
    )


def top_percentile_products(lines: DataFrame, products: DataFrame, q: float = 0.9) -> DataFrame:
    """Products whose line_total reaches their category's exact q-quantile of product line_totals.

    The quantile interpolates linearly between order statistics and is
    compared unrounded; ``perc_90`` reports it rounded to four decimals.
    """
    # One row per product, read three times.
    revenue = materialize(_product_line_totals(lines, products))
    pct = exact_percentile(revenue, ["category"], "line_total", q)
    return (
        revenue.join(pct, "category")
        .where(F.col("line_total") >= F.col("percentile"))
        .select(
            "category",
            "product_id",
            "line_total",
            F.round(F.col("percentile"), 4).cast("double").alias("perc_90"),
        )
        .orderBy("category", F.desc("line_total"), "product_id")
    )


def approx_category_percentile(
    lines: DataFrame, products: DataFrame, q: float = 0.9, accuracy: int = 10_000
) -> DataFrame:
    """Estimated q-quantile of product line_total per category.

    ``percentile_approx`` keeps a bounded sketch per group and returns one of
    the group's values whose rank is within n / accuracy of q * n.
    """
    revenue = _product_line_totals(lines, products)
    return revenue.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.percentile_approx("line_total", q, accuracy).cast(MONEY_SUM).alias("perc_90_est"),
    )


def _known_product_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rounded price x quantity per known product; products with only missing prices left out."""
    known = products.where(F.col("product_id").isNotNull()).select("product_id")
    return (
        lines.join(known, "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum(_revenue()).cast(MONEY_SUM).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )


def _ranked_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    revenue = materialize(_known_product_revenue(lines, products))
    positions = cumulative_by_value(revenue, [], "revenue", F.col("revenue"))
    cumulative = positions.select(
        "revenue",
        (F.col("weight_total") - F.col("weight_below")).cast(MONEY_SUM).alias("cumulative_revenue"),
        F.col("weight_total").alias("_total"),
    )
    return revenue.join(cumulative, "revenue").select(
        "product_id",
        "revenue",
        "cumulative_revenue",
        safe_ratio(F.col("cumulative_revenue"), F.col("_total")).alias("cumulative_share"),
        "_total",
    )


def product_revenue_ranking(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every known product's revenue, the revenue of all products at or above it, and that share of the total.

    Ties share one cumulative value.  The running total is computed per
    revenue range in parallel (``cumulative_by_value``), never in one task.
    """
    return _ranked_revenue(lines, products).drop("_total")


def pareto_products(lines: DataFrame, products: DataFrame, share: float = 0.70) -> DataFrame:
    """Known products that together make up the top ``share`` of revenue, largest first.

    A product is kept when the revenue of all products at or above it is at
    most share x total, compared exactly; the product that crosses the cut is
    excluded and tied products stay or go together.
    """
    ranked = _ranked_revenue(lines, products)
    cut = F.col("cumulative_revenue") <= F.lit(Decimal(str(share))) * F.col("_total")
    return ranked.where(cut).orderBy(F.desc("revenue"), "product_id").select("product_id")


def price_flag_summary(invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Invoice line count and line_total per (category, price flag); unknown products under a NULL category."""
    cats = products.where(F.col("product_id").isNotNull()).select("product_id", "category")
    return (
        invoices.join(cats, "product_id", "left")
        .groupBy("category", "price_flag")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").cast(MONEY_SUM).alias("line_total"))
    )


def top_products_by_units(items: DataFrame, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Products whose invoiced units are at least ``support`` of all units moved, in either direction.

    Returns lower a product's units but add to the units moved, so the cut is never negative.  Units are estimated in one
    scan of the invoice feed with a fixed number of counters per task, however large the catalogue, and are off by at most
    ``error`` of the units moved; with fewer products than ``1 / error`` they are exact.  Without any units moved, no
    product is reported.
    """
    amounts = items.dropna(subset=["product_id", "quantity"]).select(
        F.col("product_id").alias("item"), F.col("quantity").alias("amount")
    )
    return heavy_hitters(amounts, support, error).toDF("product_id", "units_est")


def returns_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Returned lines, units and amounts per product category and month; units and amounts count as positive.

    A returned line has a negative quantity after consolidation.  Products without a category form one group, and
    lines of unknown products are left out.
    """
    known = products.where(F.col("product_id").isNotNull()).select("product_id", "category")
    return (
        lines.where("quantity < 0")
        .join(known, "product_id")
        .groupBy("category", month_start("invoice_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            (-F.sum("quantity")).alias("returned_units"),
            (-F.sum("line_total")).cast(MONEY_SUM).alias("returned_amount"),
        )
    )


# ---------------------------------------------------------------- customer scores


def _score(customers: DataFrame, value: str, scores: int) -> Column:
    """1 + floor(``scores`` * share of customers with a smaller value), as a column of ``customers``.

    Ranks come from value ranges that are worked on in parallel.  Only the smallest value of each score, ``scores``
    rows in all, is brought to the driver and compared with every customer, so nothing is joined back.
    """
    ranks = cumulative_by_value(customers, [], value)
    score = 1 + F.floor(scores * F.col("weight_below") / F.col("weight_total"))
    lowest = ranks.groupBy(score.alias("score")).agg(F.min(value).alias("value")).orderBy("value").collect()
    out = F.lit(1)
    for row in lowest:
        out = F.when(F.col(value) >= F.lit(row["value"]), F.lit(int(row["score"]))).otherwise(out)
    return out.cast("int")


def customer_rfm_scores(lines: DataFrame, scores: int = 5) -> DataFrame:
    """Recency, frequency and revenue of every buying customer, each with a score from 1 (worst) to ``scores``.

    A score tells which share of customers is strictly worse, so equal values always get equal scores.
    """
    per_invoice = lines.groupBy("customer_id", "invoice_id").agg(
        F.max("invoice_date").alias("last"), F.sum("line_total").alias("total")
    )
    customers = materialize(
        per_invoice.groupBy("customer_id").agg(
            F.max("last").alias("last"), F.count(F.lit(1)).alias("invoices"), F.sum("total").cast(MONEY_SUM).alias("revenue")
        )
    )
    latest = customers.agg(F.max("last")).first()[0]
    dated = customers.withColumn("recency_days", F.datediff(F.lit(latest).cast("date"), F.col("last")))
    # The most recent customers are the best ones.
    ranked = dated.withColumn("recent", -F.col("recency_days"))
    return ranked.select(
        "customer_id", "recency_days", "invoices", "revenue",
        _score(ranked, "recent", scores).alias("recency_score"),
        _score(ranked, "invoices", scores).alias("frequency_score"),
        _score(ranked, "revenue", scores).alias("revenue_score"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB reference SQL for the analyses with their job parameters, appended to
# the clean model's common table expressions.  Tests run both and compare rows.

TOP_CUSTOMERS_BY_AVG_CHECK_SQL = _BASE + """
, per_customer AS (
  SELECT customer_id, SUM(quantity) AS units, SUM(line_total) AS total, COUNT(DISTINCT invoice_id) AS invoices
  FROM lines GROUP BY customer_id
), top AS (
  SELECT * FROM per_customer WHERE units > 5 AND units < 100
  ORDER BY CAST(total * 100 AS DOUBLE) / invoices DESC, customer_id LIMIT 10
)
SELECT t.customer_id, CAST(t.total * 100 AS DOUBLE) / t.invoices / 100 AS avg_check, c.customer_type
FROM top t LEFT JOIN C c ON c.customer_id = t.customer_id
"""

TOP_CUSTOMERS_IN_MONTH_SQL = _BASE + """
SELECT customer_id, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM P
WHERE invoice_date >= DATE '2015-12-01' AND invoice_date < DATE '2016-01-01'
  AND customer_id IN (SELECT customer_id FROM C WHERE customer_type = 'wholesaler')
GROUP BY customer_id
ORDER BY quantity DESC, customer_id
LIMIT 5
"""

TOP_CUSTOMERS_EVERY_MONTH_SQL = _BASE + """
, units AS (
  SELECT c.customer_type, CAST(date_trunc('month', p.invoice_date) AS DATE) AS month, p.customer_id,
         CAST(SUM(p.quantity) AS BIGINT) AS quantity
  FROM P p JOIN C c ON c.customer_id = p.customer_id
  WHERE c.customer_type IN ('private', 'wholesaler')
  GROUP BY ALL
)
SELECT customer_type, month, CAST(rank AS INTEGER) AS rank, customer_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_type, month ORDER BY quantity DESC, customer_id) AS rank
  FROM units
) WHERE rank <= 5
"""

CUSTOMER_FIRST_PURCHASE_SQL = _BASE + """
SELECT customer_id, MIN(invoice_date) AS first_purchase_date,
       CAST(date_trunc('month', MIN(invoice_date)) AS DATE) AS first_purchase_month,
       COUNT(DISTINCT invoice_id) AS invoices
FROM P GROUP BY customer_id
"""

CUMULATIVE_NEW_CUSTOMERS_SQL = _BASE + """
, firsts AS (
  SELECT customer_id, CAST(date_trunc('month', MIN(invoice_date)) AS DATE) AS first_purchase_month
  FROM P GROUP BY customer_id
), counts AS (
  SELECT c.customer_type, f.first_purchase_month, COUNT(*) AS new_customers
  FROM firsts f JOIN C c ON c.customer_id = f.customer_id
  WHERE c.customer_type IN ('private', 'wholesaler')
  GROUP BY ALL
)
SELECT customer_type, first_purchase_month, new_customers,
       CAST(SUM(new_customers) OVER (PARTITION BY customer_type ORDER BY first_purchase_month) AS BIGINT)
         AS new_customers_cum
FROM counts
"""

COHORT_RETENTION_MATRIX_SQL = _BASE + """
, months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month FROM P
), cohorts AS (
  SELECT customer_id, MIN(invoice_month) AS cohort_month FROM months GROUP BY customer_id
), counts AS (
  SELECT c.cohort_month, m.invoice_month, COUNT(*) AS active_customers
  FROM months m JOIN cohorts c USING (customer_id) GROUP BY ALL
), sizes AS (
  SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT k.cohort_month, k.invoice_month, s.cohort_size, k.active_customers,
       CAST(ROUND(CAST(k.active_customers AS DECIMAL(20,0)) * 100
                  / MAX(k.active_customers) OVER (PARTITION BY k.cohort_month)) / 100 AS DOUBLE) AS retention
FROM counts k JOIN sizes s USING (cohort_month)
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _BASE + """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(DISTINCT invoice_id) AS invoices,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM P GROUP BY 1
"""

CUSTOMER_REVENUE_TOTALS_SQL = _BASE + """
, per AS (
  SELECT p.customer_id, SUM(i.price * i.quantity) AS spend, COUNT(DISTINCT i.invoice_id) AS invoices
  FROM I i JOIN P p USING (invoice_id, product_id) GROUP BY p.customer_id
)
SELECT c.customer_id, c.customer_type,
       CAST(COALESCE(per.spend, 0) AS DECIMAL(38,2)) AS spend,
       CAST(COALESCE(per.invoices, 0) AS BIGINT) AS invoices
FROM C c LEFT JOIN per ON per.customer_id = c.customer_id
"""

MONTHLY_REVENUE_SHARE_SQL = _BASE + """
, monthly AS (
  SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
         CAST(SUM(line_total) AS DECIMAL(38,2)) AS line_total
  FROM lines GROUP BY 1, 2
)
SELECT year, month, line_total,
       CAST(line_total AS DOUBLE) / NULLIF(CAST(SUM(line_total) OVER (PARTITION BY year) AS DOUBLE), 0) AS month_share
FROM monthly
"""

LIKE_FOR_LIKE_GROWTH_SQL = _BASE + """
, monthly AS (
  SELECT CAST(month(l.invoice_date) AS INTEGER) AS month,
         CAST(COALESCE(SUM(l.line_total) FILTER (WHERE year(l.invoice_date) = 2014), 0) AS DECIMAL(38,2)) AS base_revenue,
         CAST(COALESCE(SUM(l.line_total) FILTER (WHERE year(l.invoice_date) = 2015), 0) AS DECIMAL(38,2)) AS current_revenue
  FROM lines l JOIN D d ON d.product_id = l.product_id
  WHERE d.category = 'Bakery'
  GROUP BY 1
)
SELECT month, base_revenue, current_revenue,
       CAST(current_revenue AS DOUBLE) / NULLIF(CAST(base_revenue AS DOUBLE), 0) - 1 AS lfl
FROM monthly
"""

LIKE_FOR_LIKE_ALL_CATEGORIES_SQL = _BASE + """
, monthly AS (
  SELECT d.category, CAST(month(l.invoice_date) AS INTEGER) AS month,
         CAST(COALESCE(SUM(l.line_total) FILTER (WHERE year(l.invoice_date) = 2014), 0) AS DECIMAL(38,2)) AS base_revenue,
         CAST(COALESCE(SUM(l.line_total) FILTER (WHERE year(l.invoice_date) = 2015), 0) AS DECIMAL(38,2)) AS current_revenue
  FROM lines l JOIN D d ON d.product_id = l.product_id
  WHERE d.category IS NOT NULL
  GROUP BY 1, 2
)
SELECT category, month, base_revenue, current_revenue,
       CAST(current_revenue AS DOUBLE) / NULLIF(CAST(base_revenue AS DOUBLE), 0) - 1 AS lfl
FROM monthly
"""

CATEGORY_REVENUE_PIVOT_SQL = _BASE + """
SELECT d.category, CAST(month(l.invoice_date) AS INTEGER) AS month,
       CAST(COALESCE(SUM(l.line_total) FILTER (WHERE year(l.invoice_date) = 2014), 0) AS DECIMAL(38,2)) AS revenue_2014,
       CAST(COALESCE(SUM(l.line_total) FILTER (WHERE year(l.invoice_date) = 2015), 0) AS DECIMAL(38,2)) AS revenue_2015
FROM lines l JOIN D d ON d.product_id = l.product_id
GROUP BY 1, 2
"""

INVOICE_SUMMARY_SQL = _BASE + """
SELECT invoice_id,
       MAX(invoice_date) AS invoice_date,
       arg_max(customer_id, (invoice_date, customer_id)) AS customer_id,
       COUNT(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(line_total) AS DECIMAL(38,2)) AS amount
FROM lines GROUP BY invoice_id
"""

TOP_PERCENTILE_PRODUCTS_SQL = _BASE + """
, revenue AS (
  SELECT d.category, l.product_id, CAST(SUM(l.line_total) AS DECIMAL(38,2)) AS line_total
  FROM lines l JOIN D d ON d.product_id = l.product_id
  WHERE d.category IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY line_total) - 1 AS r,
         COUNT(*) OVER (PARTITION BY category) AS n
  FROM revenue
), pct AS (
  SELECT category,
         MAX(line_total) FILTER (WHERE r = (n - 1) * 9 // 10) AS lo,
         MAX(line_total) FILTER (WHERE r = LEAST((n - 1) * 9 // 10 + 1, n - 1)) AS hi,
         ((n - 1) * 9 % 10) / 10.0 AS frac
  FROM ranked GROUP BY category, n
)
SELECT r.category, r.product_id, r.line_total,
       CAST(ROUND(p.lo + CAST(p.frac AS DECIMAL(10,1)) * (p.hi - p.lo), 4) AS DOUBLE) AS perc_90
FROM revenue r JOIN pct p USING (category)
WHERE r.line_total >= p.lo + CAST(p.frac AS DECIMAL(10,1)) * (p.hi - p.lo)
"""

PRICE_FLAG_SUMMARY_SQL = _BASE + """
SELECT d.category, i.price_flag, COUNT(*) AS lines, CAST(SUM(i.line_total) AS DECIMAL(38,2)) AS line_total
FROM I i LEFT JOIN D d ON d.product_id = i.product_id
GROUP BY 1, 2
"""

RETURNS_BY_CATEGORY_SQL = _BASE + """
SELECT d.category, CAST(date_trunc('month', l.invoice_date) AS DATE) AS month, COUNT(*) AS lines,
       CAST(-SUM(l.quantity) AS BIGINT) AS returned_units, -SUM(l.line_total) AS returned_amount
FROM lines l JOIN D d ON d.product_id = l.product_id
WHERE l.quantity < 0 GROUP BY 1, 2
"""

CUSTOMER_RFM_SCORES_SQL = _BASE + """
, buyers AS (
  SELECT customer_id, CAST((SELECT MAX(invoice_date) FROM lines) - MAX(invoice_date) AS INTEGER) AS recency_days,
         COUNT(DISTINCT invoice_id) AS invoices, SUM(line_total) AS revenue
  FROM lines GROUP BY customer_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INTEGER) AS revenue_score
FROM buyers
"""

APPROX_TOP_PRODUCTS_SQL = _BASE + """
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_est
FROM ri WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY product_id
HAVING SUM(quantity) * 100 >= (SELECT SUM(abs(quantity)) FROM ri WHERE product_id IS NOT NULL AND quantity IS NOT NULL)
   AND (SELECT SUM(abs(quantity)) FROM ri WHERE product_id IS NOT NULL AND quantity IS NOT NULL) > 0
"""

CUSTOMER_FLOWS_SQL = _BASE + """
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM P),
months AS (
  SELECT month FROM active UNION
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE) FROM active WHERE month < (SELECT MAX(month) FROM active)
),
marked AS (
  SELECT a.*, EXISTS (SELECT 1 FROM active b WHERE b.customer_id = a.customer_id AND b.month < a.month) AS known,
         EXISTS (SELECT 1 FROM active b WHERE b.customer_id = a.customer_id AND b.month = a.month - INTERVAL 1 MONTH) AS stayed
  FROM active a
)
SELECT m.month, COUNT(a.month) AS active_customers, COUNT(*) FILTER (WHERE NOT known) AS new_customers,
       COUNT(*) FILTER (WHERE stayed) AS kept_customers, COUNT(*) FILTER (WHERE known AND NOT stayed) AS returned_customers,
       (SELECT COUNT(*) FROM active b WHERE b.month = m.month - INTERVAL 1 MONTH) - COUNT(*) FILTER (WHERE stayed) AS lost_customers
FROM months m LEFT JOIN marked a ON a.month = m.month GROUP BY m.month
"""
