"""Runnable jobs: each takes a SparkSession and the folder holding the raw feeds.

These are the entry points a scheduler calls.  Each builds the clean model from
``raw_dir`` (one Parquet file or CSV folder per feed: customers, products,
purchases, invoice_items), runs one operator or analysis and returns a lazy
DataFrame; jobs that publish tables write them below the session's shared
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import consolidate as cons
from tillroll.operators import quality as Q
from tillroll.plans import analytics as A
from tillroll.plans import baskets, change_feed, closings, cube, demand, pipeline, prices, quarantine, repair
from tillroll.plans import warehouse as W
from tillroll.plans.model import RetailModel
from tillroll.session import materialize, new_run_dir
from tillroll.sources import feeds, text
from tillroll.streaming import streams as S

log = logging.getLogger(__name__)


def model(spark: SparkSession, raw_dir: str) -> RetailModel:
    return RetailModel(spark, raw_dir)


# ---------------------------------------------------------------- analyses


def top_customers_by_avg_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.top_customers_by_avg_check(m.lines, m.customers, n=10, units_above=5, units_below=100)


def top_customers_in_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.top_customers_in_month(m.purchases, m.customers, customer_type="wholesaler", month="2015-12", n=5)


def top_customers_every_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.top_customers_every_month(m.purchases, m.customers, k=5)


def monthly_revenue_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.monthly_revenue_share(model(spark, raw_dir).lines)


def cumulative_new_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.cumulative_new_customers(m.purchases, m.customers)


def like_for_like_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.like_for_like_growth(m.lines, m.products, category="Bakery", base=2014, current=2015)


def like_for_like_all_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.like_for_like_all_categories(m.lines, m.products, base=2014, current=2015)


def category_revenue_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.category_revenue_pivot(m.lines, m.products, years=(2014, 2015))


def top_percentile_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.top_percentile_products(m.lines, m.products, q=0.9)


def approx_category_percentile(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.approx_category_percentile(m.lines, m.products, q=0.9)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.cohort_retention(model(spark, raw_dir).purchases, cohort="2014-12")


def cohort_retention_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.cohort_retention_matrix(model(spark, raw_dir).purchases)


def customer_first_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.customer_first_purchase(model(spark, raw_dir).purchases)


def monthly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.monthly_active_customers(model(spark, raw_dir).purchases)


def approx_monthly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.approx_monthly_active_customers(model(spark, raw_dir).purchases)


def low_value_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.low_value_customers(m.lines, m.customers, threshold=20000)


def customer_revenue_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.customer_revenue_totals(m.lines, m.customers)


def pareto_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.pareto_products(m.lines, m.products, share=0.70)


def product_revenue_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.product_revenue_ranking(m.lines, m.products)


def price_flag_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return A.price_flag_summary(m.invoices, m.products)


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products holding at least 1% of all invoiced units, returns counted as units moved."""
    return A.top_products_by_units(model(spark, raw_dir).items_read, support=0.01)


def invoice_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.invoice_summary(model(spark, raw_dir).lines)


def customer_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score every buying customer from 1 to 5 on recency, frequency and revenue."""
    return A.customer_rfm_scores(model(spark, raw_dir).lines, scores=5)


def customer_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active customers per month by those who are new, stayed, came back or were lost."""
    return A.customer_flows(model(spark, raw_dir).purchases)


def price_change_effects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units and revenue in the four weeks before and after every change of a list price."""
    m = model(spark, raw_dir)
    return prices.price_change_effects(m.lines, W.snapshot_products(m.products_read), days=28)


def returns_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Returned units and amounts per product category and calendar month."""
    m = model(spark, raw_dir)
    return A.returns_by_category(m.lines, m.products)


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of products that share at least one invoice in a thousand, with support and lift."""
    return baskets.products_bought_together(model(spark, raw_dir).purchases, min_support=0.001)


def suggest_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five products for every buying customer that sell together with what they bought."""
    m = model(spark, raw_dir)
    return baskets.suggest_products(m.purchases, m.products, n=5, min_support=0.0001)


def _december_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return demand.forecast_product_demand(m.purchases_read, m.products_read, month="2015-12")


def forecast_product_demand(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units expected and sold per product in December 2015; logs the total error beside that of a naive forecast."""
    forecasts = materialize(_december_forecast(spark, raw_dir))
    errors = demand.forecast_errors(forecasts).first()
    log.info("forecast off by %.0f units, naive forecast by %.0f", errors.forecast_error, errors.naive_error)
    return forecasts.drop("naive_units")


def demand_forecast_errors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Total error of the forecast for December 2015 beside that of repeating November."""
    return demand.forecast_errors(_december_forecast(spark, raw_dir))


def revenue_restatements(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How each month's revenue changed from one month-end closing to the next."""
    m = model(spark, raw_dir)
    return closings.revenue_restatements(m.purchases_read, m.items_read)


# ---------------------------------------------------------------- reading and cleansing


def read_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feeds.read_customers(spark, raw_dir)


def read_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feeds.read_products(spark, raw_dir)


def read_purchases(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feeds.read_purchases(spark, raw_dir)


def date_parse_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchase date texts that could not be read as dates, with the rows each affects."""
    return feeds.unparseable_dates(feeds.read_raw_purchases(spark, raw_dir))


def read_invoice_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feeds.read_invoice_items(spark, raw_dir)


def consolidate_purchases(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).purchases_consolidated


def consolidate_invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).invoices_consolidated


def dropped_rows_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return cons.dropped_rows_report(m.purchases_read, m.items_read)


def dedupe_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).customers


def dedupe_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).products


def dedupe_purchases(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).purchases


def flag_price_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).invoices


def shape_clean_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published product table: the clean products without their list price."""
    return model(spark, raw_dir).products.drop("price")


def check_not_empty(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return Q.check_not_empty(
        {"customers": m.customers_read, "products": m.products_read, "purchases": m.purchases_read,
         "invoice_items": m.items_read}
    )


def extracted_tables(m: RetailModel) -> dict[str, DataFrame]:
    """The four tables of the extract stage: feeds as read and the consolidated facts."""
    return {
        "customers": m.customers_read,
        "products": m.products_read,
        "purchases": m.purchases_consolidated,
        "invoices": m.invoices_consolidated,
    }


def profile_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.profile_nulls(extracted_tables(model(spark, raw_dir)))


def find_duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return Q.find_duplicate_keys(
        {
            "customers": (m.customers_read, ["customer_id"]),
            "products": (m.products_read, ["product_id"]),
            "purchases": (m.purchases_consolidated, ["invoice_id", "product_id"]),
        }
    )


def find_duplicate_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.find_duplicate_rows(model(spark, raw_dir).customers_read, ["customer_id"])


def price_anomaly_extremes(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return Q.price_anomaly_extremes(m.invoices, m.products, n=5)


def find_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return Q.find_orphans(m.purchases, m.invoices, m.customers, m.products)


def check_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reference report in warn mode: the three checks are returned, not raised."""
    m = model(spark, raw_dir)
    return Q.check_references(m.purchases, m.invoices, m.customers, m.products, on_fail="warn")


def late_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows loaded more than a week after their invoice date, per feed and invoice month.

    Invoice lines carry no date of their own, so they take the date of their
    purchase line (rows without one are not counted).
    """
    m = model(spark, raw_dir)
    dated_items = m.items_read.join(m.purchases.select("invoice_id", "product_id", "invoice_date"),
                                    ["invoice_id", "product_id"])
    return Q.late_arrivals(m.purchases_read, "purchases", "invoice_date", 7).unionByName(
        Q.late_arrivals(dated_items, "invoice_items", "invoice_date", 7)
    )


def check_constraints(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return Q.check_constraints(m.customers, m.products, m.purchases, m.invoices)


# ---------------------------------------------------------------- pipeline


def _clean_tables(m: RetailModel) -> dict[str, DataFrame]:
    return {"customers": m.customers, "products": m.products, "purchases": m.purchases, "invoices": m.invoices}


def extract_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Extract stage into a fresh run folder; row counts of the staged tables."""
    staged = pipeline.extract(model(spark, raw_dir), f"{new_run_dir(spark, 'extract_sources')}/stage")
    return pipeline.row_counts(staged)


def write_stage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All four stages of one cleaning run, with the row counts read back from each."""
    root = f"{new_run_dir(spark, 'write_stage')}/stage"
    pipeline.clean(pipeline.extract(model(spark, raw_dir), root), root, on_fail="warn")
    return pipeline.stage_row_counts(spark, root)


def clean_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cleaning run's findings report (reference failures reported, not raised)."""
    root = f"{new_run_dir(spark, 'clean_tables')}/stage"
    return pipeline.clean(pipeline.extract(model(spark, raw_dir), root), root, on_fail="warn").report


def run_pipeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A full run that publishes despite orphans (warn mode); row counts of the published tables."""
    return pipeline.run_pipeline(spark, raw_dir, new_run_dir(spark, "run_pipeline"), on_fail="warn")


def load_typed_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pipeline.load_typed_tables(_clean_tables(model(spark, raw_dir)), new_run_dir(spark, "load_typed_tables"))


def load_with_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load every clean row that meets the warehouse rules; the rules that each of the other rows breaks."""
    target = new_run_dir(spark, "load_with_quarantine")
    return quarantine.quarantine_report(quarantine.load_with_quarantine(_clean_tables(model(spark, raw_dir)), target))


def export_clean_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pipeline.export_clean_csv(_clean_tables(model(spark, raw_dir)), new_run_dir(spark, "export_clean_csv"))


def read_csv_inferred(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the clean invoices as text, then read them back with inferred types."""
    folder = new_run_dir(spark, "read_csv_inferred")
    text.write_csv(model(spark, raw_dir).invoices, folder)
    return text.read_csv_inferred(spark, folder)


# ---------------------------------------------------------------- warehouse


def _feeds_read(m: RetailModel) -> dict[str, DataFrame]:
    return {
        "customers": m.customers_read,
        "products": m.products_read,
        "purchases": m.purchases_read,
        "invoice_items": m.items_read,
    }


def append_raw_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append one delivery of every feed to a fresh raw layer; rows per feed and load date."""
    raw = W.append_raw_load(_feeds_read(model(spark, raw_dir)), new_run_dir(spark, "append_raw_load"))
    return W.raw_load_counts(raw)


def snapshot_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Extend a fresh type 2 history by the customer feed: one version per change of customer type."""
    rows, history = model(spark, raw_dir).customers_read, W.customer_history(new_run_dir(spark, "snapshot_customers"))
    history.extend(rows, "first")
    return history.read(rows)


def snapshot_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Extend a fresh type 2 history by the product feed: one version per change of item, category or list price."""
    rows, history = model(spark, raw_dir).products_read, W.product_history(new_run_dir(spark, "snapshot_products"))
    history.extend(rows, "first")
    return history.read(rows)


def current_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One current row per customer key from the history, with the time it became current."""
    return W.current_customers(model(spark, raw_dir).customers_read)


def current_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One current row per product key from the history, with the time it became current."""
    return W.current_products(model(spark, raw_dir).products_read)


def merge_invoice_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge every load day of the invoice feed into a fresh merged table and read it resolved."""
    table = f"{new_run_dir(spark, 'merge_invoice_facts')}/invoices_merged"
    days = W.invoice_batches(model(spark, raw_dir).items_read)
    W.merge_pending(days, table, in_order=True)
    return W.merged_facts(spark, table, days.schema)


def merge_purchase_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge every load day of the purchase feed into a fresh merged table and read it resolved."""
    table = f"{new_run_dir(spark, 'merge_purchase_facts')}/purchases_merged"
    days = W.purchase_batches(model(spark, raw_dir).purchases_read)
    W.merge_pending(days, table, in_order=True)
    return W.merged_facts(spark, table, days.schema)


def unify_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return W.unify_facts(m.purchases, m.invoices)


def reconcile_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return W.reconcile_facts(m.purchases, m.invoices)


def build_star_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the star mart into a fresh folder; the line fact read back."""
    m = model(spark, raw_dir)
    mart = W.build_star_mart(
        W.unify_facts(m.purchases, m.invoices),
        W.current_customers(m.customers_read),
        W.current_products(m.products_read),
        new_run_dir(spark, "build_star_mart"),
    )
    return mart["fact"]


def historical_star_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales lines with the customer type, product attributes and list price in force on the day of sale."""
    m = model(spark, raw_dir)
    fact = W.historical_star_fact(m.lines, W.snapshot_customers(m.customers_read), W.snapshot_products(m.products_read))
    return W.build_historical_mart(fact, new_run_dir(spark, "historical_star_mart"))


def sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales by month, category and customer type with all subtotals, written as a mart table."""
    m = model(spark, raw_dir)
    return cube.write_sales_cube(cube.sales_cube(m.lines, m.products, m.customers), new_run_dir(spark, "sales_cube"))


def repair_product_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines recovered from an unknown product number; the repaired line fact is written beside them."""
    m = model(spark, raw_dir)
    repairs = materialize(repair.repair_product_ids(m.purchases, m.invoices, m.products))
    fact = repair.repaired_facts(m.purchases, m.invoices, repairs)
    fact.write.parquet(f"{new_run_dir(spark, 'repair_product_ids')}/fact_lines")
    return repairs


def sales_change_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The sales lines that are new or changed after each load day, published day by day."""
    m = model(spark, raw_dir)
    changes = change_feed.line_changes(m.purchases_read, m.items_read)
    return change_feed.publish_changes(changes, new_run_dir(spark, "sales_change_feed"))


def run_data_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The default data tests over the clean stage tables."""
    return W.run_data_tests(_clean_tables(model(spark, raw_dir)))


def warehouse_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh a fresh warehouse from one delivery; row counts per layer and table."""
    return W.refresh(spark, _feeds_read(model(spark, raw_dir)), new_run_dir(spark, "warehouse_refresh"))


# ---------------------------------------------------------------- streaming


def stream_consolidate_invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drain the invoice feed through the streaming consolidation; the current lines."""
    work = new_run_dir(spark, "stream_consolidate_invoices")
    S.drain(S.stream_consolidate_invoices(spark, raw_dir, work))
    return S.consolidated_invoices(spark, work)


def incremental_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drain the invoice feed through the streaming totals; one row."""
    work = new_run_dir(spark, "incremental_total")
    S.drain(S.stream_total_quantity(spark, raw_dir, work))
    return S.total_quantity(spark, work)


def stream_daily_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drain the purchase feed through the streaming daily totals; units and rows per invoice date."""
    work = new_run_dir(spark, "stream_daily_units")
    S.drain(S.stream_daily_units(spark, raw_dir, work))
    return S.daily_units(spark, work)


def stream_customer_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Maintain the type 2 customer history from the arriving customer feed."""
    work = new_run_dir(spark, "stream_customer_history")
    S.drain(S.stream_customer_history(spark, raw_dir, work))
    return S.streamed_customer_history(spark, work)


def stream_current_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Maintain the customer history from the arriving feed; its current versions."""
    work = new_run_dir(spark, "stream_current_customers")
    S.drain(S.stream_customer_history(spark, raw_dir, work))
    return S.current_customers(spark, work)


def stream_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_monthly_revenue")
    S.drain(S.stream_monthly_revenue(spark, raw_dir, work))
    return S.monthly_revenue(spark, work)
