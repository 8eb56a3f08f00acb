"""Failure handling, gated publishing, reruns and the CSV round trip."""

import os

import pytest
from pyspark.sql import functions as F

from tests.fixture_feeds import CUSTOMERS, PURCHASES, write_feeds
from tillroll import jobs
from tillroll.operators.quality import QualityGateError, check_references
from tillroll.plans import pipeline
from tillroll.plans.model import RetailModel
from tillroll.sources import feeds
from tillroll.sources.feeds import SourceError


def test_missing_feed_is_an_error(spark, scratch):
    folder = write_feeds(spark, scratch)
    with pytest.raises(SourceError):
        feeds.read_customers(spark, f"{folder}/absent")


def test_missing_column_is_an_error(spark, scratch):
    spark.createDataFrame([(1,)], "customer_id bigint").write.parquet(f"{scratch}/customers.parquet")
    with pytest.raises(SourceError):
        feeds.read_customers(spark, scratch)


def test_columns_bind_by_name(spark, scratch):
    folder = write_feeds(spark, scratch)
    raw = spark.read.parquet(f"{folder}/purchases.parquet")
    reordered = raw.select(*reversed(raw.columns), F.lit("x").alias("extra"))
    reordered.write.parquet(f"{scratch}/reordered/purchases.parquet")
    a = feeds.read_purchases(spark, folder).collect()
    b = feeds.read_purchases(spark, f"{scratch}/reordered").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_unparseable_dates_become_null(spark, scratch):
    odd = PURCHASES + [
        (107, "2015-02-30", 1, 10, 1),
        (108, " 2015-03-01 ", 1, 10, 1),
        (109, "2015-03-02 10:11:12", 1, 10, 1),
        (110, "n/a", 1, 10, 1),
        (111, "02/03/2015", 1, 10, 1),
    ]
    folder = write_feeds(spark, scratch, purchases=odd)
    got = {r["invoice_id"]: r["invoice_date"] for r in feeds.read_purchases(spark, folder).collect()}
    assert got[107] is None and got[110] is None and got[111] is None
    assert str(got[108]) == "2015-03-01" and str(got[109]) == "2015-03-02"
    report = feeds.date_parse_report(feeds.read_raw_purchases(spark, folder)).first()
    assert report["unparseable_dates"] == 3


def test_unparseable_dates_are_listed_as_stored(spark, scratch):
    odd = [(107, "2015-02-30", 1, 10, 1), (108, "n/a", 1, 10, 1), (109, " N/A", 1, 10, 1), (110, "", 1, 10, 1)]
    folder = write_feeds(spark, scratch, purchases=PURCHASES + odd + odd[1:2] + [(111, None, 1, 10, 1)])
    found = jobs.date_parse_report(spark, folder).collect()
    assert sorted(map(tuple, found)) == [("", 1), (" N/A", 1), ("2015-02-30", 1), ("n/a", 2)]


def test_listed_dates_account_for_every_missing_date(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    listed = sum(r.row_count for r in jobs.date_parse_report(spark, folder).collect())
    with_text = feeds.read_raw_purchases(spark, folder).where("date IS NOT NULL").count()
    assert listed == with_text - feeds.read_purchases(spark, folder).where("invoice_date IS NOT NULL").count()


def test_orphan_fails_the_gate_and_leaves_published_output(spark, scratch):
    good = write_feeds(spark, f"{scratch}/good")
    out = f"{scratch}/out"
    first = {r["table_name"]: r["row_count"] for r in pipeline.run_pipeline(spark, good, out).collect()}
    before = {n: sorted(map(tuple, df.collect())) for n, df in pipeline.read_published(spark, out).items()}
    # Customer 9 is unknown to the customer feed: a broken reference.
    bad = write_feeds(spark, f"{scratch}/bad", purchases=PURCHASES + [(120, "2015-05-05", 9, 10, 1)])
    with pytest.raises(QualityGateError):
        pipeline.run_pipeline(spark, bad, out)
    after = {n: sorted(map(tuple, df.collect())) for n, df in pipeline.read_published(spark, out).items()}
    assert before == after
    assert first["dim_customers"] == 5


def test_each_foreign_key_is_enforced(spark, scratch):
    cases = {
        "purchases_customers": {"purchases": PURCHASES + [(120, "2015-05-05", 9, 10, 1)]},
        "purchases_products": {"purchases": PURCHASES + [(121, "2015-05-05", 1, 99, 1)]},
        "invoices_products": {"items": [(122, 98, 1, 1.0, None)]},
    }
    for i, (fk, override) in enumerate(cases.items()):
        m = RetailModel(spark, write_feeds(spark, f"{scratch}/{i}", **override))
        report = {
            r["check_name"]: r["orphan_count"]
            for r in check_references(m.purchases, m.invoices, m.customers, m.products, on_fail="warn").collect()
        }
        assert report[fk] == 1 and sum(report.values()) == 1
        with pytest.raises(QualityGateError):
            check_references(m.purchases, m.invoices, m.customers, m.products, on_fail="raise")


def test_rerun_publishes_identical_tables(spark, scratch):
    folder = write_feeds(spark, f"{scratch}/feeds")
    out = f"{scratch}/out"
    pipeline.run_pipeline(spark, folder, out)
    first = {n: sorted(map(tuple, df.collect())) for n, df in pipeline.read_published(spark, out).items()}
    pipeline.run_pipeline(spark, folder, out)
    second = {n: sorted(map(tuple, df.collect())) for n, df in pipeline.read_published(spark, out).items()}
    assert first == second


def test_load_refuses_on_violations_and_loads_clean_tables(spark, scratch):
    # Customer 5 has no type (passes); an unknown type violates the accepted values.
    clean = RetailModel(spark, write_feeds(spark, f"{scratch}/clean"))
    tables = {"customers": clean.customers, "products": clean.products, "purchases": clean.purchases,
              "invoices": clean.invoices.where("price_flag = 'valid'")}
    got = pipeline.load_typed_tables(tables, f"{scratch}/wh").collect()
    assert all(r["loaded"] for r in got)
    loaded = pipeline.read_published(spark, f"{scratch}/wh")
    assert dict(loaded["dim_customers"].dtypes)["customer_id"] == "int"
    bad = RetailModel(spark, write_feeds(spark, f"{scratch}/bad", customers=CUSTOMERS + [(6, "retail")]))
    tables["customers"] = bad.customers
    got = pipeline.load_typed_tables(tables, f"{scratch}/wh2").collect()
    assert not any(r["loaded"] for r in got)
    with pytest.raises(FileNotFoundError):
        pipeline.read_published(spark, f"{scratch}/wh2")


def test_csv_export_round_trip(spark, scratch):
    from tests.fixture_feeds import PRODUCTS

    # Made-up product names with a comma, quotes, a line break and empty text.
    products = PRODUCTS + [(14, 'Tea "earl", grey\nloose', "Drinks", 3.0), (15, "", None, 1.0)]
    m = RetailModel(spark, write_feeds(spark, f"{scratch}/feeds", products=products))
    tables = {"customers": m.customers, "products": m.products, "purchases": m.purchases, "invoices": m.invoices}
    report = {r["table_name"]: r for r in pipeline.export_clean_csv(tables, f"{scratch}/csv").collect()}
    assert report["products"]["header"] == "product_id,item,category"
    from tillroll.sources.text import read_csv_typed

    for name, df in tables.items():
        src = df.drop("price") if name == "products" else df
        back = read_csv_typed(spark, f"{scratch}/csv/{name}", src.schema)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)
        assert report[name]["row_count"] == src.count()


def test_csv_feeds_read_like_parquet_feeds(spark, scratch):
    """Feeds delivered as CSV give the same clean tables; NA marks a missing price."""
    from tillroll.plans import analytics as A
    from tillroll.sources.text import write_csv

    folder = write_feeds(spark, f"{scratch}/parquet")
    for name in ("customers", "products", "purchases", "invoice_items"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "products":
            df = df.withColumn("price", F.coalesce(F.col("price").cast("string"), F.lit("NA")))
        write_csv(df, f"{scratch}/csv/{name}.csv")
    a = RetailModel(spark, folder)
    b = RetailModel(spark, f"{scratch}/csv", fmt="csv")
    assert sorted(map(tuple, b.products.collect())) == sorted(map(tuple, a.products.collect()))
    got = A.top_customers_by_avg_check(b.lines, b.customers).collect()
    assert got == A.top_customers_by_avg_check(a.lines, a.customers).collect()
