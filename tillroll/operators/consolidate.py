"""Consolidation of split fact lines.

A line can arrive split over several rows or delivered twice; consolidation
sums every row of a line key.  Rows missing a key part cannot be attributed
and are dropped (``dropped_rows_report`` counts them).  Both aggregations are
ordinary ``groupBy`` sums, so Spark pre-aggregates on the map side before the
shuffle and a hot key never sends all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE

PURCHASE_KEYS = ["invoice_id", "product_id", "invoice_date", "customer_id"]
LINE_KEYS = ["invoice_id", "product_id"]


def _all_present(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def consolidate_purchases(purchases: DataFrame, batch_keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum quantity per (invoice_id, product_id, invoice_date, customer_id).

    Rows with a NULL in any of the four are dropped; an all-NULL quantity sums
    to 0.  ``batch_keys`` (such as a load date) consolidate each batch on its own.
    """
    return (
        purchases.where(_all_present(PURCHASE_KEYS))
        .groupBy(*batch_keys, *PURCHASE_KEYS)
        .agg(F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint")).alias("quantity"))
    )


def consolidate_invoices(items: DataFrame, batch_keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum quantity and line_total per (invoice_id, product_id) and derive the unit price.

    ``price`` is line_total / quantity as a double, NULL when quantity is 0.
    ``batch_keys`` consolidate each batch on its own.
    """
    summed = (
        items.where(_all_present(LINE_KEYS))
        .groupBy(*batch_keys, *LINE_KEYS)
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint")).alias("quantity"),
            F.coalesce(F.sum("line_total"), F.lit(0).cast("decimal(28,2)")).alias("line_total"),
        )
    )
    return summed.withColumn(
        "price",
        F.col("line_total").cast("double") / F.when(F.col("quantity") != 0, F.col("quantity").cast("double")),
    )


def dropped_rows_report(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Rows read, dropped for a missing key part, and kept, per fact feed.

    ``purchases`` and ``items`` are the feeds as read (dates already parsed).
    One pass over each feed; the two one-row results are unioned.
    """

    def report(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(~_all_present(keys)).alias("rows_dropped"),
        ).withColumn("rows_kept", F.col("rows_read") - F.col("rows_dropped"))

    return report(purchases, "purchases", PURCHASE_KEYS).unionByName(report(items, "invoice_items", LINE_KEYS))


# DuckDB reference SQL over the clean model's common table expressions.
CONSOLIDATE_PURCHASES_SQL = _BASE + "SELECT * FROM pc\n"
CONSOLIDATE_INVOICES_SQL = _BASE + "SELECT * FROM ic\n"
DROPPED_ROWS_REPORT_SQL = _BASE + """
SELECT 'purchases' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE invoice_id IS NULL OR product_id IS NULL OR invoice_date IS NULL OR customer_id IS NULL)
         AS rows_dropped,
       COUNT(*) FILTER (WHERE NOT (invoice_id IS NULL OR product_id IS NULL OR invoice_date IS NULL OR customer_id IS NULL))
         AS rows_kept
FROM rpu
UNION ALL
SELECT 'invoice_items', COUNT(*), COUNT(*) FILTER (WHERE invoice_id IS NULL OR product_id IS NULL),
       COUNT(*) FILTER (WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL)
FROM ri
"""
