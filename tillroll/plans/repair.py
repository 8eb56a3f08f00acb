"""Lines that fall apart because one of the two feeds holds an unknown product number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_unit_price_valid
from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE
from tillroll.plans.warehouse import LINE_KEYS, unify_facts


def repair_product_ids(purchases: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of one purchase and one invoice line that belong together under the product number that is known.

    Both lines lack a partner, agree in invoice and quantity, and just one of their products is in the catalogue.  Only
    unambiguous pairs are returned.  They are found by counting the lines of each kind per invoice and quantity, so
    an invoice with very many lone lines gives no pairs to go through.
    """
    p = purchases.join(invoices.select(*LINE_KEYS), LINE_KEYS, "left_anti")
    i = invoices.join(purchases.select(*LINE_KEYS), LINE_KEYS, "left_anti")
    nothing = [F.lit(None).cast(t) for t in ("date", "bigint", "decimal(28,2)")]
    lone = p.select(*LINE_KEYS, "quantity", F.lit("p").alias("feed"), "invoice_date", "customer_id", nothing[2].alias("line_total")).union(
        i.select(*LINE_KEYS, "quantity", F.lit("i"), *nothing[:2], "line_total")
    )
    catalogue = products.where("product_id IS NOT NULL").select("product_id", F.lit(True).alias("known"), F.col("price").alias("list_price"))
    kinds = {(feed, known): f"{feed}_{'known' if known else 'unknown'}" for feed in "pi" for known in (True, False)}
    line = F.struct("product_id", "invoice_date", "customer_id", "line_total", "list_price")
    counts = []
    for (feed, known), name in kinds.items():
        of_kind = (F.col("feed") == feed) & (F.col("known").isNotNull() if known else F.col("known").isNull())
        counts += [F.count_if(of_kind).alias(f"n_{name}"), F.max(F.when(of_kind, line)).alias(name)]
    groups = lone.join(catalogue, "product_id", "left").groupBy("invoice_id", "quantity").agg(*counts)

    def pairs(good: str, bad: str, wrong_in: str) -> DataFrame:
        """Groups with one line of each kind; ``good`` has the known product."""
        bought, billed = (good, bad) if good[0] == "p" else (bad, good)
        valid = exact_unit_price_valid(f"{billed}.line_total", "quantity", f"{good}.list_price")
        return groups.where(f"n_{good} = 1 AND n_{bad} = 1").select(
            "invoice_id", F.col(f"{good}.product_id").alias("product_id"),
            F.col(f"{bad}.product_id").alias("unknown_product_id"), F.lit(wrong_in).alias("wrong_in"),
            f"{bought}.invoice_date", f"{bought}.customer_id", "quantity", f"{billed}.line_total",
            F.when(valid, "valid").otherwise("invalid").alias("price_flag"),
        )

    return pairs("i_known", "p_unknown", "purchases").union(pairs("p_known", "i_unknown", "invoice_items"))


def repaired_facts(purchases: DataFrame, invoices: DataFrame, repairs: DataFrame) -> DataFrame:
    """The unified line fact with the two lines of each repair joined into one under the known product."""

    def renamed(facts: DataFrame, feed: str) -> DataFrame:
        wrong = repairs.where(F.col("wrong_in") == feed).select(
            "invoice_id", F.col("unknown_product_id").alias("product_id"), F.col("product_id").alias("_right"),
            F.col("price_flag").alias("_flag"),
        )
        fixed = facts.join(wrong, LINE_KEYS, "left").withColumn("product_id", F.coalesce("_right", "product_id"))
        if "price_flag" in facts.columns:
            fixed = fixed.withColumn("price_flag", F.coalesce("_flag", "price_flag"))
        return fixed.select(facts.columns)

    return unify_facts(renamed(purchases, "purchases"), renamed(invoices, "invoice_items"))


# DuckDB reference SQL over the clean model's common table expressions.
REPAIR_PRODUCT_IDS_SQL = _BASE + """
, lone_p AS (SELECT *, product_id IN (SELECT product_id FROM D WHERE product_id IS NOT NULL) AS known FROM P
             WHERE NOT EXISTS (SELECT 1 FROM I WHERE I.invoice_id = P.invoice_id AND I.product_id = P.product_id)),
lone_i AS (SELECT *, product_id IN (SELECT product_id FROM D WHERE product_id IS NOT NULL) AS known FROM I
           WHERE NOT EXISTS (SELECT 1 FROM P WHERE I.invoice_id = P.invoice_id AND I.product_id = P.product_id)),
candidate AS (
  SELECT p.invoice_id, p.product_id AS p_id, i.product_id AS i_id, p.known AS p_known, p.invoice_date, p.customer_id,
         p.quantity, i.line_total
  FROM lone_p p JOIN lone_i i ON i.invoice_id = p.invoice_id AND i.quantity = p.quantity AND i.known <> p.known
),
single AS (
  SELECT * FROM candidate
  QUALIFY COUNT(*) OVER (PARTITION BY invoice_id, p_id) = 1 AND COUNT(*) OVER (PARTITION BY invoice_id, i_id) = 1
)
SELECT invoice_id, CASE WHEN p_known THEN p_id ELSE i_id END AS product_id,
       CASE WHEN p_known THEN i_id ELSE p_id END AS unknown_product_id,
       CASE WHEN p_known THEN 'invoice_items' ELSE 'purchases' END AS wrong_in,
       invoice_date, customer_id, quantity, line_total,
       CASE WHEN (quantity > 0 AND line_total > 0 AND line_total <= price * quantity)
              OR (quantity < 0 AND line_total < 0 AND line_total >= price * quantity) THEN 'valid' ELSE 'invalid' END AS price_flag
FROM single JOIN D d ON d.product_id = CASE WHEN p_known THEN p_id ELSE i_id END
"""
