"""Sales for dashboards: every subtotal by month, category and customer type, with true distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start
from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE
from tillroll.sources.stage import new_run_id, publish

#: Dimensions, and the flag that says that a row sums up all of its values.
DIMENSIONS = {"month": "all_months", "category": "all_categories", "customer_type": "all_types"}
MEASURES = {"lines": "bigint", "units": "bigint", "revenue": "decimal(38,2)", "invoices": "bigint", "customers": "bigint"}


def in_every_grouping(df: DataFrame) -> DataFrame:
    """Each row once for every subset of the dimensions: those left out become NULL, and their flags true."""
    rows = df.withColumn("_left_out", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DIMENSIONS) - 1))))
    flags = {d: F.col("_left_out").bitwiseAND(1 << i) != 0 for i, d in enumerate(DIMENSIONS)}
    return rows.select(
        *[F.when(~out, F.col(d)).alias(d) for d, out in flags.items()],
        *[out.alias(DIMENSIONS[d]) for d, out in flags.items()],
        *[c for c in df.columns if c not in DIMENSIONS],
    )


def count_ids(placed: DataFrame, column: str, measure: str) -> DataFrame:
    """How many values of ``column`` each group of every grouping has.

    The groups of one value are collected where it is, so no table of all values in all groups is ever built.
    """
    types = dict(placed.dtypes)

    def group(left_out: int) -> Column:
        out = {d: bool(left_out >> i & 1) for i, d in enumerate(DIMENSIONS)}
        values = [(F.lit(None).cast(types[d]) if out[d] else F.col(d)).alias(d) for d in DIMENSIONS]
        return F.struct(*values, *[F.lit(out[d]).alias(flag) for d, flag in DIMENSIONS.items()])

    names = [f"_{i}" for i in range(2 ** len(DIMENSIONS))]
    cells = placed.select(*DIMENSIONS, column).distinct().repartition(column)
    seen = cells.groupBy(column).agg(*[F.collect_set(group(i)).alias(n) for i, n in enumerate(names)])
    groups = seen.select(F.inline(F.concat(*names)))
    return groups.groupBy(*groups.columns).agg(F.count(F.lit(1)).alias(measure))


def sales_cube(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, units, revenue, invoices and customers for every subset of month, category and customer type.

    Rows are summed up to the finest groups before they are repeated for the subtotals.  Invoices and customers can't be
    added up, so each one counts once in every group that it is in; counting starts before the shuffle, and the total over
    everything is no heavier for any task than a small group.
    """
    category = products.where("product_id IS NOT NULL").select("product_id", "category")
    kind = customers.where("customer_id IS NOT NULL").select("customer_id", "customer_type")
    placed = (
        lines.join(category, "product_id", "left")
        .join(kind, "customer_id", "left")
        .groupBy(month_start("invoice_date").alias("month"), "category", "customer_type", "invoice_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    )
    groups = [*DIMENSIONS, *DIMENSIONS.values()]
    sums = placed.groupBy(*DIMENSIONS).agg(*[F.sum(m).alias(m) for m in ("lines", "units", "revenue")])
    parts = [in_every_grouping(sums)]
    for measure, column in (("invoices", "invoice_id"), ("customers", "customer_id")):
        parts.append(count_ids(placed, column, measure))
    every = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    return every.groupBy(*groups).agg(*[F.sum(m).cast(t).alias(m) for m, t in MEASURES.items()])


def write_sales_cube(cube: DataFrame, mart_dir: str) -> DataFrame:
    """Publish the cube as a mart table, in place of the one before, and read it back."""
    return publish(cube.sparkSession, {"sales_cube": cube}, mart_dir, new_run_id())["sales_cube"]


# DuckDB reference SQL over the clean model's common table expressions.
SALES_CUBE_SQL = _BASE + """
, placed AS (
  SELECT CAST(date_trunc('month', l.invoice_date) AS DATE) AS month, d.category, c.customer_type,
         l.invoice_id, l.customer_id, l.quantity, l.line_total
  FROM lines l LEFT JOIN D d ON d.product_id = l.product_id LEFT JOIN C c ON c.customer_id = l.customer_id
)
SELECT month, category, customer_type, GROUPING(month) = 1 AS all_months, GROUPING(category) = 1 AS all_categories,
       GROUPING(customer_type) = 1 AS all_types, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       SUM(line_total) AS revenue, COUNT(DISTINCT invoice_id) AS invoices, COUNT(DISTINCT customer_id) AS customers
FROM placed GROUP BY CUBE (month, category, customer_type)
HAVING COUNT(*) > 0
"""
