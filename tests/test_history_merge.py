"""Dimension history and incremental fact merges: laws that tie the incremental forms to batch forms."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators.dedupe import dedupe_customers, dedupe_products
from tillroll.plans import warehouse as W
from tillroll.sources import feeds


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("feed", ["customers", "products"])
def test_history_built_load_by_load_equals_full_snapshot(spark, scratch, feed):
    read = {"customers": feeds.read_customers, "products": feeds.read_products}[feed]
    build = {"customers": W.customer_history, "products": W.product_history}[feed]
    snapshot = {"customers": W.snapshot_customers, "products": W.snapshot_products}[feed]
    rows, history = read(spark, data_dir("odd")), build(f"{scratch}/history")
    seqs = sorted(r[0] for r in rows.select("row_seq").distinct().collect())
    cuts = [seqs[0], seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3], seqs[-1] + 1]
    for i, (first, last) in enumerate(zip(cuts, cuts[1:])):
        # Each load sends the last rows of the one before it again.
        part = rows.where((F.col("row_seq") >= first - 20) & (F.col("row_seq") < last))
        history.extend(part, str(i))
        if i:
            history.extend(part, str(i))
    assert _sorted(history.read(rows)) == _sorted(snapshot(rows))


def test_current_dimension_equals_keep_last(spark):
    customers = feeds.read_customers(spark, data_dir("odd"))
    current = W.current_customers(customers).drop("valid_from")
    assert _sorted(current) == _sorted(dedupe_customers(customers).where("customer_id IS NOT NULL"))
    products = feeds.read_products(spark, data_dir("odd"))
    current = W.current_products(products).drop("valid_from")
    assert _sorted(current) == _sorted(dedupe_products(products).where("product_id IS NOT NULL"))


def test_merging_day_by_day_equals_catch_up_and_replay_changes_nothing(spark, scratch):
    items = feeds.read_invoice_items(spark, data_dir("sf0.001"))
    batches = W.invoice_batches(items)
    days = sorted(r[0] for r in batches.select("load_date").distinct().collect())
    stepwise = f"{scratch}/stepwise"
    for cut in (days[len(days) // 3], days[2 * len(days) // 3], days[-1]):
        W.merge_pending(batches.where(F.col("load_date") <= F.lit(cut)), stepwise)
    at_once = f"{scratch}/at_once"
    W.merge_pending(batches, at_once)
    merged = _sorted(W.merged_facts(spark, stepwise))
    assert merged == _sorted(W.merged_facts(spark, at_once))
    W.replay_day(batches, stepwise, days[0])
    W.replay_day(batches, stepwise, days[len(days) // 2])
    assert _sorted(W.merged_facts(spark, stepwise)) == merged
    # A restart with nothing new applies nothing.
    W.merge_pending(batches, stepwise)
    assert _sorted(W.merged_facts(spark, stepwise)) == merged


def test_purchase_merge_keeps_each_keys_latest_load_day(spark, scratch):
    purchases = feeds.read_purchases(spark, data_dir("odd"))
    table = f"{scratch}/purchases"
    W.merge_pending(W.purchase_batches(purchases), table)
    merged = W.merged_facts(spark, table)
    assert merged.count() == merged.select("invoice_id", "product_id").distinct().count()
    latest = (
        W.with_load_date(purchases)
        .where("invoice_id IS NOT NULL AND product_id IS NOT NULL AND invoice_date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("invoice_id", "product_id")
        .agg(F.max("load_date").alias("load_date"))
    )
    assert _sorted(merged.select("invoice_id", "product_id", "load_date")) == _sorted(latest)


def test_compacted_merge_table_equals_the_merged_view(spark, scratch):
    from tillroll.operators import merge

    items = feeds.read_invoice_items(spark, data_dir("sf0.001"))
    table = f"{scratch}/merged"
    W.merge_pending(W.invoice_batches(items), table)
    keys = ["invoice_id", "product_id"]
    compacted = merge.compact(spark, table, keys, "load_date", f"{scratch}/compact")
    assert _sorted(compacted) == _sorted(merge.read_merged(spark, table, keys, "load_date"))


def test_model_from_frames_equals_model_from_folder(spark):
    from tillroll.plans.model import RetailModel

    raw = data_dir("sf0.001")
    a = RetailModel(spark, raw)
    b = RetailModel.from_frames(
        feeds.read_customers(spark, raw), feeds.read_products(spark, raw),
        feeds.read_purchases(spark, raw), feeds.read_invoice_items(spark, raw),
    )
    assert _sorted(b.lines) == _sorted(a.lines)


def test_snapshot_of_a_hot_key_matches_brute_force(spark):
    import datetime as dt
    import random

    from tillroll.operators.history import snapshot_dimension

    rnd = random.Random(9)
    start = dt.datetime(2014, 1, 1)
    rows = []
    for seq in range(400):
        key = 1 if seq % 2 else rnd.randint(2, 6)
        value = rnd.choice(["private", "private", "wholesaler", None])
        rows.append((key, value, seq, start + dt.timedelta(hours=seq)))
    rows.append(rows[10])  # an exact repeat of one delivered row
    df = spark.createDataFrame(rows, "customer_id bigint, customer_type string, row_seq bigint, load_at timestamp")
    got = _sorted(snapshot_dimension(df, "customer_id", ["customer_type"], ranges=4))
    expected = []
    for key in sorted({r[0] for r in rows}):
        seq = sorted({r for r in rows if r[0] == key}, key=lambda r: r[2])
        opened = [r for i, r in enumerate(seq) if i == 0 or r[1] != seq[i - 1][1]]
        for v, r in enumerate(opened):
            nxt = opened[v + 1][3] if v + 1 < len(opened) else None
            expected.append((key, v + 1, r[1], r[3], nxt, nxt is None))
    assert got == sorted(expected, key=repr)
