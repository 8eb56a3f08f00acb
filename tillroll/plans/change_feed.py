"""The sales lines that are new or changed after each load day, for systems that follow the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import merge
from tillroll.operators.consolidate import LINE_KEYS, PURCHASE_KEYS, consolidate_invoices, consolidate_purchases
from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE
from tillroll.plans.warehouse import merge_pending, with_load_date

STATE = ["invoice_date", "customer_id", "purchase_quantity", "invoice_quantity", "line_total"]


def line_changes(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """One row per load day and line whose state that day's rows have changed, with the new state.

    ``purchases`` and ``items`` are the feeds as read.  A line's state is worked out from its own few rows: running sums,
    and the latest purchase so far.  No load day looks at lines that it does not touch.
    """
    bought = consolidate_purchases(with_load_date(purchases), batch_keys=("load_date",))
    version = Window.partitionBy(*PURCHASE_KEYS).orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    # Of a line's purchases, the latest date counts, then the greatest customer; of that one, its newest sum.
    latest = F.struct("invoice_date", "customer_id", "load_date", F.sum("quantity").over(version).alias("quantity"))
    bought = bought.select(*LINE_KEYS, "load_date", latest.alias("p")).groupBy(*LINE_KEYS, "load_date").agg(F.max("p").alias("p"))
    billed = consolidate_invoices(with_load_date(items), batch_keys=("load_date",)).drop("price")
    days = Window.partitionBy(*LINE_KEYS).orderBy("load_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    states = (
        bought.join(billed, [*LINE_KEYS, "load_date"], "full_outer")
        .withColumn("p", F.max("p").over(so_far))
        .select(
            *LINE_KEYS, "load_date", "p.invoice_date", "p.customer_id", F.col("p.quantity").alias("purchase_quantity"),
            F.sum("quantity").over(so_far).alias("invoice_quantity"),
            F.sum("line_total").over(so_far).cast("decimal(28,2)").alias("line_total"),
        )
        .withColumn("now", F.struct(*STATE))
        .withColumn("before", F.lag("now").over(days))
    )
    change = F.when(F.col("before").isNull(), "new").otherwise("changed")
    return states.where(~F.col("now").eqNullSafe(F.col("before"))).select("load_date", *LINE_KEYS, change.alias("change"), *STATE)


def publish_changes(changes: DataFrame, table_dir: str) -> DataFrame:
    """Publish each load day's change set as its own partition, and read all of them.

    Days that are complete are not written again, so a run that was stopped goes on after the last whole day, and
    replaying a day changes nothing.
    """
    merge_pending(changes, table_dir)
    table = merge.applied_batches(changes.sparkSession, table_dir, changes.schema)
    return table.select([F.col(c).cast(t).alias(c) for c, t in changes.dtypes])


# DuckDB reference SQL: every line's state after each of its load days, from all rows loaded until then.
SALES_CHANGE_FEED_SQL = _BASE + """
, pr AS (SELECT *, CAST(load_at AS DATE) AS load_date FROM rpu
         WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL AND invoice_date IS NOT NULL AND customer_id IS NOT NULL),
ir AS (SELECT *, CAST(load_at AS DATE) AS load_date FROM ri WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL),
days AS (SELECT invoice_id, product_id, load_date AS day FROM pr UNION SELECT invoice_id, product_id, load_date FROM ir),
p_sum AS (
  SELECT d.invoice_id, d.product_id, day, invoice_date, customer_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity
  FROM days d JOIN pr ON pr.invoice_id = d.invoice_id AND pr.product_id = d.product_id AND load_date <= day
  GROUP BY ALL
),
p_now AS (
  SELECT * FROM p_sum
  QUALIFY row_number() OVER (PARTITION BY invoice_id, product_id, day ORDER BY invoice_date DESC, customer_id DESC) = 1
),
i_now AS (
  SELECT d.invoice_id, d.product_id, day, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity,
         CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(28,2)) AS line_total
  FROM days d JOIN ir ON ir.invoice_id = d.invoice_id AND ir.product_id = d.product_id AND load_date <= day
  GROUP BY ALL
),
state AS (
  SELECT d.day AS load_date, d.invoice_id, d.product_id, p.invoice_date, p.customer_id, p.quantity AS purchase_quantity,
         i.quantity AS invoice_quantity, i.line_total,
         {'a': p.invoice_date, 'b': p.customer_id, 'c': p.quantity, 'd': i.quantity, 'e': i.line_total} AS now
  FROM days d LEFT JOIN p_now p USING (invoice_id, product_id, day) LEFT JOIN i_now i USING (invoice_id, product_id, day)
),
compared AS (SELECT *, LAG(now) OVER (PARTITION BY invoice_id, product_id ORDER BY load_date) AS before FROM state)
SELECT load_date, invoice_id, product_id, CASE WHEN before IS NULL THEN 'new' ELSE 'changed' END AS change,
       invoice_date, customer_id, purchase_quantity, invoice_quantity, line_total
FROM compared WHERE now IS DISTINCT FROM before
"""
