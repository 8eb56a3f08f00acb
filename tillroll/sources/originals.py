"""The retailer's original delimited files: own headers, own date format, no load columns.

Files are read as text and typed by explicit rules, so nothing is guessed from their contents.  Where the same key comes
several times, the last record of the file counts; every record therefore gets its number in file order, across the
files of a folder and the parts in which they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import cents, whole_number
from tillroll.sources.feeds import MISSING_TOKENS, SourceError, open_feed
from tillroll.sources.specs import FEEDS, LOAD_COLUMNS

#: Header of each column where it differs from the column's name.
HEADERS = {
    "customers": {"customer_id": "CustomerID"},
    "products": {},
    "purchases": {"invoice_id": "InvoiceID", "customer_id": "CustomerID"},
    "invoice_items": {"invoice_id": "InvoiceID"},
}
DATE_FORMAT = "dd.MM.yyyy"


def in_file_order(raw: DataFrame, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows read from files, and ``row_seq``: 1, 2, ... by file name and place in the file.

    Spark reads files in parts, in any order.  Rows are numbered within their part, and a table with one row per part
    says how many rows come before it.  Spark's driver lists all these parts to plan the scan, so the table is as small
    as that list.
    """
    part = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    rows = raw.select(*columns, part.alias("_part"), F.monotonically_increasing_id().alias("_at"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    )
    return rows.join(F.broadcast(parts), "_part").withColumn("row_seq", F.col("_at") + F.col("_shift")).drop(
        "_part", "_at", "_shift"
    )


def read_source_file(
    spark: SparkSession, folder: str, name: str, load_at: dt.datetime, headers: dict[str, str] | None = None,
    date_format: str = DATE_FORMAT,
) -> DataFrame:
    """One file, or folder of files, ``folder/name.csv``, typed and named as the feed's reader returns it.

    Text that stands for a missing value reads as NULL and other text stays as it is.  Whole numbers may be written like
    7.0; anything that is no whole number fails the run.  Dates that can't be read become NULL.
    """
    spec = FEEDS[name]
    headers = HEADERS[name] if headers is None else headers
    raw = open_feed(spark, folder, spec, "csv")
    own = [(c, t) for c, t in spec.columns if (c, t) not in LOAD_COLUMNS]
    missing = [h for c, _ in own if (h := headers.get(c, c)) not in raw.columns]
    if missing:
        raise SourceError(f"source file {name!r} lacks columns {missing}")

    def typed(column: str, kind: str) -> Column:
        text = raw[f"`{headers.get(column, column)}`"]
        text = F.when(~text.isin(*MISSING_TOKENS), text)
        if column == "date":
            return F.try_to_timestamp(text, F.lit(date_format)).cast("date").alias("invoice_date")
        if kind == "bigint":
            text = whole_number(text)
        elif kind == "double":
            text = cents(text.cast("double"))
        return text.alias(column)

    return in_file_order(raw, [typed(c, t) for c, t in own]).withColumn("load_at", F.lit(load_at).cast("timestamp"))


def read_source_files(
    spark: SparkSession, folder: str, load_at: dt.datetime | None = None, headers: dict[str, dict[str, str]] | None = None,
    date_format: str = DATE_FORMAT,
) -> dict[str, DataFrame]:
    """All four files of ``folder``; a missing file or column raises before anything is read."""
    load_at = load_at or dt.datetime.now(dt.timezone.utc)
    return {
        name: read_source_file(spark, folder, name, load_at, (headers or HEADERS).get(name), date_format) for name in FEEDS
    }
