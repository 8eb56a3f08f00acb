"""What a change of a list price did to sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import utc_date
from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE
from tillroll.plans.warehouse import PRODUCT_VERSIONS_CTE_SQL

MONEY_SUM = "decimal(38,2)"


def price_change_effects(lines: DataFrame, products_history: DataFrame, days: int = 28) -> DataFrame:
    """Units and revenue of a product in the ``days`` before and from each change of its list price.

    Lines are summed up per product and day first, so a product on every other invoice brings no more rows to the join
    than any other.  Changes without sales have a row of zeros.
    """
    priced = products_history.select("product_id", "version", F.col("price").alias("new_price"), "valid_from")
    earlier = products_history.select("product_id", (F.col("version") + 1).alias("version"), F.col("price").alias("old_price"))
    changes = priced.join(earlier, ["product_id", "version"]).where("old_price <> new_price").select(
        "product_id", "version", utc_date("valid_from").alias("changed_on"), "old_price", "new_price"
    )
    daily = lines.groupBy("product_id", "invoice_date").agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    away = F.datediff("invoice_date", "changed_on")
    sold = daily.join(changes.select("product_id", "version", "changed_on"), "product_id").where(away.between(-days, days - 1))

    def total(measure: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(measure)))

    sides = {"before": away < 0, "after": away >= 0}
    sums = {f"{m}_{side}": total(m, when) for m in ("units", "revenue") for side, when in sides.items()}
    effects = sold.groupBy("product_id", "version").agg(*[c.alias(n) for n, c in sums.items()])
    return changes.join(effects, ["product_id", "version"], "left").select(
        *changes.columns,
        *[F.coalesce(n, F.lit(0)).cast("bigint" if n.startswith("units") else MONEY_SUM).alias(n) for n in sums],
    )


# DuckDB reference SQL over the clean model's common table expressions.
PRICE_CHANGE_EFFECTS_SQL = _BASE + PRODUCT_VERSIONS_CTE_SQL + """
, changes AS (
  SELECT v.product_id, v.version, CAST(v.valid_from AS DATE) AS changed_on, o.price AS old_price, v.price AS new_price
  FROM p_versions v JOIN p_versions o ON o.product_id = v.product_id AND o.version = v.version - 1
  WHERE v.price <> o.price
)
SELECT c.product_id, c.version, changed_on, old_price, new_price,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE invoice_date < changed_on), 0) AS BIGINT) AS units_before,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE invoice_date >= changed_on), 0) AS BIGINT) AS units_after,
       COALESCE(SUM(line_total) FILTER (WHERE invoice_date < changed_on), 0) AS revenue_before,
       COALESCE(SUM(line_total) FILTER (WHERE invoice_date >= changed_on), 0) AS revenue_after
FROM changes c LEFT JOIN lines l
  ON l.product_id = c.product_id AND l.invoice_date BETWEEN c.changed_on - 28 AND c.changed_on + 27
GROUP BY ALL
"""
