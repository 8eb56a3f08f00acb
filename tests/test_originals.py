"""Original delimited files, read by header, in file order, and staged together.  All rows are made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.fixture_feeds import write_feeds
from tillroll.plans import pipeline, warehouse
from tillroll.plans.model import RetailModel
from tillroll.sources import originals, stage
from tillroll.sources.feeds import SourceError

FILES = {
    "customers": 'customer_type,CustomerID\nprivate,1.0\n" wholesaler",2.0\nN/A,3.0\nwholesaler,1.0\n',
    "products": 'product_id,item,category,price\n10.0,"Tea, ""green""\nloose",Drinks,2.5\n11.0,null,"",nan\n',
    "purchases": "InvoiceID,date,CustomerID,product_id,quantity\n7.0,31.12.2015,1.0,10.0,2.0\n8,31.02.2015,1,10,1\n",
    "invoice_items": "InvoiceID,product_id,quantity,line_total,note\n7.0,10.0,2.0,5.0,\n",
}


def write_files(folder, **changed) -> str:
    for name, text in {**FILES, **changed}.items():
        if text is not None:
            Path(folder, f"{name}.csv").write_text(text)
    return str(folder)


def test_values_of_original_files(spark, tmp_path):
    read = originals.read_source_files(spark, write_files(tmp_path))
    customers = read["customers"].orderBy("row_seq").select("row_seq", "customer_id", "customer_type").collect()
    assert [tuple(r) for r in customers] == [(1, 1, "private"), (2, 2, " wholesaler"), (3, 3, None), (4, 1, "wholesaler")]
    assert [tuple(r)[:3] for r in read["products"].orderBy("row_seq").collect()] == [
        (10, 'Tea, "green"\nloose', "Drinks"), (11, None, None)
    ]
    dates = {r.invoice_id: r.invoice_date for r in read["purchases"].collect()}
    assert dates == {7: dt.date(2015, 12, 31), 8: None}


def test_records_are_numbered_across_the_parts_of_a_folder(spark, tmp_path):
    folder = tmp_path / "customers.csv"
    folder.mkdir()
    ids = iter(range(10_000))
    for part, n in enumerate([3, 1, 700, 20]):
        rows = "".join(f"{next(ids)}.0,private\n" for _ in range(n))
        (folder / f"part-{part}.csv").write_text("CustomerID,customer_type\n" + rows)
    read = originals.read_source_file(spark, str(tmp_path), "customers", dt.datetime(2016, 1, 1))
    assert sorted((r.row_seq, r.customer_id) for r in read.collect()) == [(i + 1, i) for i in range(724)]


def test_last_record_of_the_file_wins(spark, tmp_path):
    (tmp_path / "in").mkdir()
    files = originals.read_source_files(spark, write_files(tmp_path / "in"))
    fact = warehouse.load_source_files(files, str(tmp_path / "out"))["fact"]
    row = fact.where("invoice_id = 7").first()
    assert (row.customer_type, row.item, row.price_flag) == ("wholesaler", 'Tea, "green"\nloose', "valid")


def test_a_broken_file_stages_nothing(spark, tmp_path):
    (tmp_path / "in").mkdir()
    broken = FILES["invoice_items"].replace("7.0,10.0,2.0", "7.0,10.0,7.5")
    files = originals.read_source_files(spark, write_files(tmp_path / "in", invoice_items=broken))
    with pytest.raises(PySparkException, match="not a whole number: 7.5"):
        warehouse.load_source_files(files, str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError):
        stage.read_published(spark, str(tmp_path / "out" / "stage"))


@pytest.mark.parametrize("changed", [{"products": None}, {"products": "product_id,item,price\n1,a,2\n"}])
def test_missing_files_and_columns_are_errors(spark, tmp_path, changed):
    with pytest.raises(SourceError):
        originals.read_source_files(spark, write_files(tmp_path, **changed))


def test_an_unreadable_feed_leaves_the_stage_as_it_was(spark, tmp_path):
    good = write_feeds(spark, f"{tmp_path}/good")
    pipeline.extract(RetailModel(spark, good), f"{tmp_path}/run")
    before = stage.read_published(spark, f"{tmp_path}/run/main")["customers"].count()
    bad = write_feeds(spark, f"{tmp_path}/bad", customers=[(1, "private")])
    for part in Path(bad, "invoice_items.parquet").glob("part-*"):
        data = bytearray(part.read_bytes())
        data[4 : len(data) // 3] = bytes(len(data) // 3 - 4)  # the footer stays whole, the rows don't
        part.write_bytes(data)
    for checksum in Path(bad, "invoice_items.parquet").glob(".*.crc"):
        checksum.unlink()
    with pytest.raises((PySparkException, Py4JJavaError)):
        pipeline.extract(RetailModel(spark, bad), f"{tmp_path}/run")
    assert stage.read_published(spark, f"{tmp_path}/run/main")["customers"].count() == before == 6
