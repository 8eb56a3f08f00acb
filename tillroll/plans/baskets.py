"""Products that share an invoice more often than chance would have it, and what to suggest to customers from that."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import decimal_lit, fraction_digits
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE
from tillroll.session import materialize

#: Products of a basket that meet in one task at most; larger baskets are cut into blocks.
BLOCK = 256


def _frequent_pairs(purchases: DataFrame, min_support: float) -> tuple[DataFrame, int]:
    """Pairs of products whose shared baskets are at least ``min_support`` of all, and the number of baskets.

    Columns: product_a < product_b, invoices (that hold both), _with_a, _with_b (invoices that hold either one).

    A basket is the set of products of one invoice.  A pair can't be more frequent than either of its products, so rare
    products are dropped first: at most (products per basket / ``min_support``) are left, however large the catalogue.
    A basket of very many products is cut into blocks, and each pair of blocks meets under a key of its own, so neither
    a large basket nor a product that most baskets hold is left to one task.  Pairs are counted before the shuffle.
    """
    baskets = purchases.select("invoice_id", "product_id").distinct()
    total = baskets.select("invoice_id").distinct().count()
    enough = F.col("invoices").cast("decimal(20,0)") >= decimal_lit(min_support) * F.lit(total).cast("decimal(20,0)")
    frequent = materialize(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("invoices")).where(enough))
    items = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    blocks = items.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        "invoice_id", F.ceil(F.col("_n") / BLOCK).cast("int").alias("_blocks")
    )
    dealt = items.join(blocks, "invoice_id").withColumn("_own", F.pmod(F.xxhash64("product_id"), "_blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    a = dealt.select("invoice_id", F.col("_own").alias("_p"), others.alias("_q"), F.col("product_id").alias("product_a"))
    b = dealt.select("invoice_id", others.alias("_p"), F.col("_own").alias("_q"), F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, ["invoice_id", "_p", "_q"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .where(enough)
    )
    for side in ("a", "b"):
        pairs = pairs.join(frequent.toDF(f"product_{side}", f"_with_{side}"), f"product_{side}")
    return pairs, total


def _lift(total: int) -> Column:
    expected = F.col("_with_a").cast("double") * F.col("_with_b").cast("double")
    return (F.col("invoices").cast("double") * F.lit(float(total)) / expected).alias("lift")


def products_bought_together(purchases: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Pairs of products whose shared baskets are at least ``min_support`` of all, with support and lift."""
    pairs, total = _frequent_pairs(purchases, min_support)
    support = (F.col("invoices").cast("double") / F.lit(float(total))).alias("support")
    return pairs.select("product_a", "product_b", "invoices", support, _lift(total))


def suggest_products(purchases: DataFrame, products: DataFrame, n: int = 5, min_support: float = 0.0001) -> DataFrame:
    """For every buying customer the ``n`` catalogue products of greatest lift with something that they bought.

    Products that the customer has bought already are left out.  ``because_of`` is the bought product behind a
    suggestion.  Lifts are ordered as exact fractions; ties go to the smaller product number.

    Each product's partners are sorted by lift once.  Ahead of a product that belongs among a customer's ``n`` best, its
    list can only hold products that the customer has bought and better suggestions.  So of a customer with k products,
    the first k + n - 1 partners of each are enough, however long the lists are.
    """
    counted, total = _frequent_pairs(purchases, min_support)
    share = fraction_digits("invoices", F.col("_with_a").cast("decimal(19,0)") * F.col("_with_b").cast("decimal(19,0)"))
    pairs = materialize(counted.select("product_a", "product_b", share.alias("_share"), _lift(total)))
    both_ways = pairs.toDF("because_of", "product_id", "_share", "lift").unionByName(
        pairs.toDF("product_id", "because_of", "_share", "lift")
    )
    # The greatest of these structs is the pair of greatest lift, then of the smallest product number.
    partner = F.struct("_share", (-F.col("product_id")).alias("_minus_id"), "lift")
    partners = (
        both_ways.join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("because_of")
        .agg(F.sort_array(F.collect_list(partner), asc=False).alias("_partners"))
    )
    bought = materialize(purchases.select("customer_id", "product_id").distinct())
    held = bought.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("_held"))
    nearest = F.explode(F.slice("_partners", F.lit(1), F.col("_held") + F.lit(n - 1))).alias("_partner")
    suggested = (
        bought.join(held, "customer_id")
        .join(partners.withColumnRenamed("because_of", "product_id"), "product_id")
        .select("customer_id", F.col("product_id").alias("because_of"), nearest)
        .groupBy("customer_id", (-F.col("_partner._minus_id")).alias("product_id"))
        .agg(F.max(F.struct("_partner._share", (-F.col("because_of")).alias("_minus_id"), "_partner.lift")).alias("_best"))
        .join(bought, ["customer_id", "product_id"], "left_anti")
    )
    order = [F.col("_best._share").desc(), F.col("product_id")]
    return top_k_per_group(suggested, ["customer_id"], order, n, spread_col="product_id").select(
        "customer_id", "rank", "product_id", (-F.col("_best._minus_id")).alias("because_of"), "_best.lift"
    )


# DuckDB reference SQL over the clean model's common table expressions.
PRODUCTS_BOUGHT_TOGETHER_SQL = _BASE + """
, basket AS (SELECT DISTINCT invoice_id, product_id FROM P),
total AS (SELECT COUNT(DISTINCT invoice_id) AS n FROM basket),
held AS (SELECT product_id, COUNT(*) AS k FROM basket GROUP BY product_id),
pair AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS invoices
  FROM basket a JOIN basket b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)
SELECT product_a, product_b, invoices, invoices / n AS support,
       CAST(invoices AS DOUBLE) * n / (CAST(x.k AS DOUBLE) * y.k) AS lift
FROM pair, total, held x, held y
WHERE x.product_id = product_a AND y.product_id = product_b AND invoices * 1000 >= n
"""

SUGGEST_PRODUCTS_SQL = _BASE + """
, basket AS (SELECT DISTINCT invoice_id, product_id FROM P),
total AS (SELECT COUNT(DISTINCT invoice_id) AS n FROM basket),
held AS (SELECT product_id, COUNT(*) AS k FROM basket GROUP BY product_id),
pair AS (
  SELECT a.product_id AS because_of, b.product_id, COUNT(*) AS invoices
  FROM basket a JOIN basket b ON a.invoice_id = b.invoice_id AND a.product_id <> b.product_id
  GROUP BY 1, 2
),
lifted AS (
  SELECT because_of, pair.product_id, CAST(invoices AS DOUBLE) * n / (CAST(x.k AS DOUBLE) * y.k) AS lift,
         CAST(invoices AS HUGEINT) * 1000000000000000000000000000000 // (x.k * y.k) AS exact
  FROM pair, total, held x, held y
  WHERE x.product_id = because_of AND y.product_id = pair.product_id AND invoices * 10000 >= n
),
bought AS (SELECT DISTINCT customer_id, product_id FROM P),
best AS (
  SELECT customer_id, l.product_id, because_of, lift, exact
  FROM bought JOIN lifted l ON because_of = bought.product_id
  WHERE l.product_id IN (SELECT product_id FROM D)
    AND NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = bought.customer_id AND o.product_id = l.product_id)
  QUALIFY row_number() OVER (PARTITION BY customer_id, l.product_id ORDER BY exact DESC, because_of) = 1
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY exact DESC, product_id) AS INT) AS rank,
       product_id, because_of, lift
FROM best
QUALIFY rank <= 5
"""
