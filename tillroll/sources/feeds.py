"""Readers of the four raw feeds.

Columns bind by name, so a feed whose columns arrive in another order reads the
same; undeclared columns are never read (the Parquet scan prunes them).  A
missing feed or a missing declared column raises ``SourceError``: an absent
input must stop a run, never look like an empty table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import cents, parse_invoice_date
from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE
from tillroll.sources.specs import CUSTOMERS, INVOICE_ITEMS, PRODUCTS, PURCHASES, FeedSpec
from tillroll.sources.text import READ_OPTIONS


class SourceError(RuntimeError):
    """A feed is missing or lacks a declared column."""


def feed_path(raw_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{raw_dir.rstrip('/')}/{name}.{fmt}"


def open_feed(spark: SparkSession, raw_dir: str, spec: FeedSpec, fmt: str = "parquet", stream: bool = False) -> DataFrame:
    """The feed as stored, batch or streaming; raises ``SourceError`` when it cannot be read.

    A streaming read takes its schema from the stored files, so a stream and
    a batch read of the same feed see the same columns.
    """
    path = feed_path(raw_dir, spec.name, fmt)
    try:
        if fmt == "csv":
            batch = spark.read.options(**READ_OPTIONS).csv(path)
            if not stream:
                return batch
            return spark.readStream.schema(batch.schema).options(**READ_OPTIONS).csv(path)
        batch = spark.read.parquet(path)
        return spark.readStream.schema(batch.schema).parquet(path) if stream else batch
    except AnalysisException as exc:
        raise SourceError(f"feed {spec.name!r} cannot be read from {path}: {exc}") from exc


# Text that delimited feeds use for a missing number, the default missing-value markers of the
# pandas CSV reader: empty, #N/A, #N/A N/A, #NA, -1.#IND, -1.#QNAN, -NaN, -nan, 1.#IND, 1.#QNAN,
# <NA>, N/A, NA, NULL, NaN, None, n/a, nan, null.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def bind(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Select ``spec``'s columns by name, cast to their declared types; fail on a missing column.

    Text columns of a delimited feed that are declared numeric treat the usual
    missing-value markers as NULL; any other text that is not a number fails
    the cast (ANSI mode) instead of silently becoming NULL.
    """
    present = dict(raw.dtypes)
    missing = [c for c in spec.names if c not in present]
    if missing:
        raise SourceError(f"feed {spec.name!r} lacks declared columns {missing}")

    def typed(c: str, t: str):
        col = F.col(c)
        if present[c] == "string" and t not in ("string", "timestamp"):
            col = F.when(~F.trim(col).isin(*MISSING_TOKENS), col)
        return col.cast(t).alias(c)

    return raw.select([typed(c, t) for c, t in spec.columns])


def read_feed(spark: SparkSession, raw_dir: str, spec: FeedSpec, fmt: str = "parquet") -> DataFrame:
    """Read ``spec``'s columns by name from ``raw_dir``, typed as declared.

    ``fmt`` is ``parquet`` or ``csv``.  CSV is read as text with a header,
    doubled quotes as escapes and empty fields as NULL, then cast; under ANSI
    mode a malformed number fails the read instead of turning into NULL.
    """
    return bind(open_feed(spark, raw_dir, spec, fmt), spec)


def no_rows(spark: SparkSession, spec: FeedSpec) -> DataFrame:
    """An empty feed with ``spec``'s declared columns."""
    return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in spec.columns))


def customers_from(raw: DataFrame) -> DataFrame:
    """customer_id, customer_type (as stored), row_seq, load_at."""
    return bind(raw, CUSTOMERS)


def products_from(raw: DataFrame) -> DataFrame:
    """product_id, item, category, price in cents (NaN as NULL), row_seq, load_at."""
    return bind(raw, PRODUCTS).withColumn("price", cents("price"))


def purchases_from(raw: DataFrame) -> DataFrame:
    """invoice_id, invoice_date (parsed from text), customer_id, product_id, quantity, row_seq, load_at."""
    return bind(raw, PURCHASES).select(
        "invoice_id",
        parse_invoice_date("date").alias("invoice_date"),
        "customer_id",
        "product_id",
        "quantity",
        "row_seq",
        "load_at",
    )


def items_from(raw: DataFrame) -> DataFrame:
    """invoice_id, product_id, quantity, line_total in cents (NaN as NULL), row_seq, load_at; no note."""
    return bind(raw, INVOICE_ITEMS).withColumn("line_total", cents("line_total"))


def read_customers(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """The customer feed as read: one row per feed row."""
    return customers_from(open_feed(spark, raw_dir, CUSTOMERS, fmt))


def read_products(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """The product feed as read, list price in cents."""
    return products_from(open_feed(spark, raw_dir, PRODUCTS, fmt))


def read_purchases(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """The purchase feed as read, invoice date parsed."""
    return purchases_from(open_feed(spark, raw_dir, PURCHASES, fmt))


def read_invoice_items(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """The invoice line feed as read, amounts in cents; the free-text note is never read."""
    return items_from(open_feed(spark, raw_dir, INVOICE_ITEMS, fmt))


def date_parse_report(purchases_raw: DataFrame) -> DataFrame:
    """One row: rows read, NULL date texts, and non-NULL texts that are not valid dates.

    ``purchases_raw`` is the feed as stored (with its ``date`` text column).
    """
    parsed = parse_invoice_date("date")
    return purchases_raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
        F.count_if(F.col("date").isNotNull() & parsed.isNull()).alias("unparseable_dates"),
    )


def unparseable_dates(purchases_raw: DataFrame) -> DataFrame:
    """Each stored date text that is not a valid date, exactly as stored, with the number of rows that have it."""
    return (
        purchases_raw.where(F.col("date").isNotNull() & parse_invoice_date("date").isNull())
        .groupBy(F.col("date").alias("date_text"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def read_raw_purchases(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """The purchase feed with its date still as text, for the date parse report."""
    return read_feed(spark, raw_dir, PURCHASES, fmt)


# DuckDB reference SQL of the readers, over the clean model's common table expressions.
READ_CUSTOMERS_SQL = _BASE + "SELECT customer_id, customer_type, row_seq, load_at FROM rc\n"
READ_PRODUCTS_SQL = _BASE + "SELECT product_id, item, category, price, row_seq, load_at FROM rp\n"
READ_PURCHASES_SQL = (
    _BASE + "SELECT invoice_id, invoice_date, customer_id, product_id, quantity, row_seq, load_at FROM rpu\n"
)
READ_INVOICE_ITEMS_SQL = _BASE + "SELECT invoice_id, product_id, quantity, line_total, row_seq, load_at FROM ri\n"
