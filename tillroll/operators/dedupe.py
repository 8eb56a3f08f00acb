"""Keep-last deduplication by business key.

"Last" is an explicit order (the load sequence, or the latest date then the
greatest customer), never file order.  The winner is found with
``max(struct(order..., values...))`` per key: an aggregate, so Spark keeps one
running candidate per key on the map side and a key with millions of rows
costs one row in the shuffle.  NULL keys form one group, as ``groupBy`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE


def keep_last(df: DataFrame, keys: list[str], order_by: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Returns ``keys + columns``.  Ties on ``order_by`` are broken by the
    remaining columns, so the result is deterministic; for feeds whose order
    column is unique per delivered line the tie-break never matters.
    """
    payload = [c for c in columns if c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by + payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """Clean customer dimension: the latest delivered record (greatest row_seq) per customer_id."""
    return keep_last(customers, ["customer_id"], ["row_seq"], ["customer_type"])


def dedupe_products(products: DataFrame) -> DataFrame:
    """Clean product dimension: the latest delivered record per product_id, with its list price."""
    return keep_last(products, ["product_id"], ["row_seq"], ["item", "category", "price"])


def dedupe_purchases(consolidated: DataFrame, batch_keys: tuple[str, ...] = ()) -> DataFrame:
    """One purchase per (invoice_id, product_id): the latest date, then the greatest customer_id.

    Losing rows (earlier versions of a corrected line) are discarded, not
    added.  ``batch_keys`` deduplicate each batch on its own.
    """
    return keep_last(
        consolidated,
        [*batch_keys, "invoice_id", "product_id"],
        ["invoice_date", "customer_id"],
        ["invoice_date", "customer_id", "quantity"],
    )


# DuckDB reference SQL over the clean model's common table expressions.
DEDUPE_CUSTOMERS_SQL = _BASE + "SELECT * FROM C\n"
DEDUPE_PRODUCTS_SQL = _BASE + "SELECT * FROM D\n"
DEDUPE_PURCHASES_SQL = _BASE + "SELECT * FROM P\n"
SHAPE_CLEAN_TABLES_SQL = _BASE + "SELECT product_id, item, category FROM D\n"
