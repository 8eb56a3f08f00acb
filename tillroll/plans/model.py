"""The clean retail model built from the four raw feeds.

``RetailModel`` wires readers, consolidation, deduplication and price flagging
into the four clean tables every analysis uses:

* ``customers`` (C): last record per customer_id,
* ``products`` (D): last record per product_id, with list price,
* ``purchases`` (P): consolidated, then the latest version per line key,
* ``invoices`` (I): consolidated and flagged against D,

and ``lines``, the invoice lines that have a purchase (I join P on the line
key).  Everything is lazy: a property builds a plan, and only the caller's
action runs it.  ``I`` and ``P`` both come out of aggregations on the line
key, so their join reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.consolidate import consolidate_invoices, consolidate_purchases
from tillroll.operators.dedupe import dedupe_customers, dedupe_products, dedupe_purchases
from tillroll.operators.quality import flag_price_anomalies
from tillroll.sources import feeds
from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL

__all__ = ["CLEAN_TABLES_SQL", "RetailModel"]


class RetailModel:
    """Clean tables of one set of raw feeds; every attribute is a lazy DataFrame."""

    def __init__(self, spark: SparkSession, raw_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.raw_dir = raw_dir
        self.fmt = fmt

    @classmethod
    def from_frames(
        cls,
        customers: DataFrame,
        products: DataFrame,
        purchases: DataFrame,
        items: DataFrame,
    ) -> "RetailModel":
        """A model over feeds already read (typed as the readers return them)."""
        model = cls(customers.sparkSession, "", "parquet")
        model.__dict__.update(
            customers_read=customers, products_read=products, purchases_read=purchases, items_read=items
        )
        return model

    # Feeds as read.
    @cached_property
    def customers_read(self) -> DataFrame:
        return feeds.read_customers(self.spark, self.raw_dir, self.fmt)

    @cached_property
    def products_read(self) -> DataFrame:
        return feeds.read_products(self.spark, self.raw_dir, self.fmt)

    @cached_property
    def purchases_read(self) -> DataFrame:
        return feeds.read_purchases(self.spark, self.raw_dir, self.fmt)

    @cached_property
    def items_read(self) -> DataFrame:
        return feeds.read_invoice_items(self.spark, self.raw_dir, self.fmt)

    # Consolidated facts.
    @cached_property
    def purchases_consolidated(self) -> DataFrame:
        return consolidate_purchases(self.purchases_read)

    @cached_property
    def invoices_consolidated(self) -> DataFrame:
        return consolidate_invoices(self.items_read)

    # Clean tables.
    @cached_property
    def customers(self) -> DataFrame:
        """C: the clean customer dimension."""
        return dedupe_customers(self.customers_read)

    @cached_property
    def products(self) -> DataFrame:
        """D: the clean product dimension with list price."""
        return dedupe_products(self.products_read)

    @cached_property
    def purchases(self) -> DataFrame:
        """P: one purchase per line key."""
        return dedupe_purchases(self.purchases_consolidated)

    @cached_property
    def invoices(self) -> DataFrame:
        """I: consolidated invoice lines with rounded unit price and price flag."""
        return flag_price_anomalies(self.invoices_consolidated, self.products)

    @cached_property
    def lines(self) -> DataFrame:
        """Invoice lines with their purchase: I inner join P on (invoice_id, product_id).

        Columns: invoice_id, product_id, invoice_date, customer_id,
        purchase_quantity, quantity (invoiced), line_total, price, price_flag.
        """
        p = self.purchases.withColumnRenamed("quantity", "purchase_quantity")
        return self.invoices.join(p, ["invoice_id", "product_id"], "inner")

