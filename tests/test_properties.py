"""Laws of the cleansing operators on the odd tables."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators.consolidate import consolidate_invoices, consolidate_purchases
from tillroll.operators.dedupe import dedupe_customers, dedupe_products, dedupe_purchases
from tillroll.sources import feeds


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_consolidation_preserves_totals_of_fully_keyed_rows(spark):
    raw = data_dir("odd")
    purchases = feeds.read_purchases(spark, raw)
    keyed = purchases.where(
        "invoice_id IS NOT NULL AND product_id IS NOT NULL AND invoice_date IS NOT NULL AND customer_id IS NOT NULL"
    )
    assert (
        consolidate_purchases(purchases).agg(F.sum("quantity")).first()[0]
        == keyed.agg(F.coalesce(F.sum("quantity"), F.lit(0))).first()[0]
    )
    items = feeds.read_invoice_items(spark, raw)
    keyed_items = items.where("invoice_id IS NOT NULL AND product_id IS NOT NULL")
    got = consolidate_invoices(items).agg(F.sum("quantity"), F.sum("line_total")).first()
    want = keyed_items.agg(F.sum("quantity"), F.sum("line_total")).first()
    assert tuple(got) == tuple(want)


def test_dedupe_is_idempotent(spark):
    raw = data_dir("odd")
    customers = feeds.read_customers(spark, raw)
    once = dedupe_customers(customers)
    again = dedupe_customers(once.withColumn("row_seq", F.lit(0).cast("bigint")))
    assert _sorted(again) == _sorted(once)
    products = dedupe_products(feeds.read_products(spark, raw))
    assert _sorted(dedupe_products(products.withColumn("row_seq", F.lit(0).cast("bigint")))) == _sorted(products)
    p = dedupe_purchases(consolidate_purchases(feeds.read_purchases(spark, raw)))
    assert _sorted(dedupe_purchases(p)) == _sorted(p)
