"""What must hold between jobs, whatever the data."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.plans import baskets, change_feed, quarantine, repair
from tillroll.plans import warehouse as W
from tillroll.plans.model import RetailModel


@pytest.fixture(scope="module")
def model(spark):
    return RetailModel(spark, data_dir("odd"))


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_loaded_and_quarantined_rows_are_the_source_rows(model, scratch):
    clean = {"customers": model.customers, "products": model.products, "purchases": model.purchases, "invoices": model.invoices}
    for _ in range(2):  # a rerun replaces everything
        tables = quarantine.load_with_quarantine(clean, scratch)
    sources = dict(zip(("dim_customers", "dim_products", "src_purchases", "src_invoices"), clean.values()))
    for name, source in sources.items():
        keys = [c for c in source.columns if c.endswith("_id")]
        parts = [tables[p + name].select([F.col(k).cast("bigint") for k in keys]) for p in ("", quarantine.PREFIX)]
        assert _sorted(parts[0].union(parts[1])) == _sorted(source.select(keys))


def test_large_baskets_give_all_their_pairs(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK", 3)
    rows = [(1, p) for p in range(20)] + [(2, p) for p in range(0, 20, 2)] + [(3, 5), (3, 5), (4, 99)]
    found = baskets.products_bought_together(spark.createDataFrame(rows, "invoice_id bigint, product_id bigint"), 0.01)
    pairs = {(r.product_a, r.product_b): r.invoices for r in found.collect()}
    assert pairs == {(a, b): 1 + (a % 2 == b % 2 == 0) for b in range(20) for a in range(b)}


def test_each_repair_joins_two_lines(model):
    repairs = repair.repair_product_ids(model.purchases, model.invoices, model.products)
    before = W.unify_facts(model.purchases, model.invoices)
    after = repair.repaired_facts(model.purchases, model.invoices, repairs)
    assert after.count() == before.count() - repairs.count()
    joined = after.join(repairs.select("invoice_id", "product_id"), ["invoice_id", "product_id"])
    assert joined.where("purchase_quantity = invoice_quantity").count() == repairs.count()


def test_last_change_of_each_line_is_its_state(model, scratch):
    changes = change_feed.line_changes(model.purchases_read, model.items_read)
    half = changes.agg(F.percentile_approx(F.datediff("load_date", F.lit("1970-01-01")), 0.5)).first()[0]
    change_feed.publish_changes(changes.where(F.datediff("load_date", F.lit("1970-01-01")) < half), scratch)
    published = change_feed.publish_changes(changes, scratch)
    assert published.count() == changes.count()
    last = published.groupBy("invoice_id", "product_id").agg(F.max(F.struct("load_date", *change_feed.STATE)).alias("s"))
    state = W.unify_facts(model.purchases, model.invoices).select("invoice_id", "product_id", *change_feed.STATE)
    assert _sorted(last.select("invoice_id", "product_id", *[f"s.{c}" for c in change_feed.STATE])) == _sorted(state)
