"""Warehouse layers: raw load log, dimension history, merged facts, data tests and the star mart.

* raw: every load of every feed appended, partitioned by load date;
* stage: type 2 history of both dimensions, facts merged load day by load
  day (idempotent, resumable), data tests;
* mart: one line fact with both quantities and current dimension attributes,
  written partitioned by invoice month.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.columns import exact_unit_price_valid, month_start, utc_date
from tillroll.operators import merge
from tillroll.operators.consolidate import consolidate_invoices, consolidate_purchases
from tillroll.operators.dedupe import dedupe_purchases
from tillroll.operators.history import StoredHistory, attach_as_of, current_dimension, snapshot_dimension
from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE
from tillroll.plans.model import RetailModel
from tillroll.sources.specs import CUSTOMER_TYPES, PRICE_FLAGS
from tillroll.sources.stage import new_run_id, publish, write_tables

LINE_KEYS = ["invoice_id", "product_id"]
CUSTOMER_TRACKED = ["customer_type"]
PRODUCT_TRACKED = ["item", "category", "price"]


# ---------------------------------------------------------------- raw layer


def with_load_date(df: DataFrame) -> DataFrame:
    """Adds load_date, the UTC calendar date of load_at."""
    return df.withColumn("load_date", utc_date("load_at"))


def append_raw_load(feeds: dict[str, DataFrame], raw_root: str) -> dict[str, DataFrame]:
    """Append each feed, as read, to its raw table ``raw_root/<feed>`` partitioned by load date.

    Nothing is deduplicated or removed and earlier loads are never rewritten;
    appending the same load again records it again.  Returns the raw tables read back.
    """
    spark = next(iter(feeds.values())).sparkSession
    out = {}
    for name, df in feeds.items():
        path = f"{raw_root.rstrip('/')}/{name}"
        # Rebalance on the partition column: about one file per load day, while AQE still splits a huge day.
        with_load_date(df).hint("rebalance", "load_date").write.mode("append").partitionBy("load_date").parquet(path)
        out[name] = spark.read.schema(with_load_date(df).schema).parquet(path)
    return out


def replace_delivery(feeds: dict[str, DataFrame], raw_root: str, delivery: str) -> dict[str, DataFrame]:
    """Write each feed to its raw table as ``delivery``, replacing what an earlier attempt at it has left.

    Returns the raw tables with all deliveries.
    """
    out = {}
    for name, df in feeds.items():
        path, rows = f"{raw_root.rstrip('/')}/{name}", with_load_date(df)
        rows.hint("rebalance", "load_date").write.mode("overwrite").partitionBy("load_date").parquet(
            f"{path}/delivery={delivery}"
        )
        schema = StructType(rows.schema.fields).add("delivery", "string")
        out[name] = df.sparkSession.read.schema(schema).parquet(path).drop("delivery")
    return out


def raw_load_counts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table_name, load_date) of the raw tables."""
    frames = [
        df.groupBy(F.col("load_date").cast("date").alias("load_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "load_date", "row_count")
        for name, df in raw_tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- dimension history


def snapshot_customers(customers_read: DataFrame) -> DataFrame:
    return snapshot_dimension(customers_read, "customer_id", CUSTOMER_TRACKED)


def snapshot_products(products_read: DataFrame) -> DataFrame:
    return snapshot_dimension(products_read, "product_id", PRODUCT_TRACKED)


def customer_history(table_dir: str) -> StoredHistory:
    return StoredHistory(table_dir, "customer_id", CUSTOMER_TRACKED)


def product_history(table_dir: str) -> StoredHistory:
    return StoredHistory(table_dir, "product_id", PRODUCT_TRACKED)


def current_customers(customers_read: DataFrame) -> DataFrame:
    return current_dimension(snapshot_customers(customers_read), "customer_id", CUSTOMER_TRACKED)


def current_products(products_read: DataFrame) -> DataFrame:
    return current_dimension(snapshot_products(products_read), "product_id", PRODUCT_TRACKED)


# ---------------------------------------------------------------- merged facts


def by_load_day(rows: DataFrame) -> DataFrame:
    """The rows that have a line key, in order of load day and line key over the partitions.

    One shuffle serves all later steps: rows of a line and day are together for consolidation and deduplication, and the
    rows of a day are in few partitions when the day is written.
    """
    keyed = with_load_date(rows).dropna(subset=LINE_KEYS)
    return keyed.repartitionByRange("load_date", *LINE_KEYS)


def invoice_batches(items_read: DataFrame) -> DataFrame:
    """Each load day's invoice rows consolidated on their own, keyed by (load_date, line key), in order of days."""
    rows = items_read.select(*LINE_KEYS, "quantity", "line_total", "load_at")
    return consolidate_invoices(by_load_day(rows), batch_keys=("load_date",))


def purchase_batches(purchases_read: DataFrame) -> DataFrame:
    """Each load day's purchase rows consolidated and deduplicated on their own, in order of days."""
    rows = purchases_read.select(*LINE_KEYS, "invoice_date", "customer_id", "quantity", "load_at")
    consolidated = consolidate_purchases(by_load_day(rows), batch_keys=("load_date",))
    return dedupe_purchases(consolidated, batch_keys=("load_date",))


def merge_pending(batches: DataFrame, table_dir: str, in_order: bool = False) -> None:
    """Apply every load day that the table lacks or has other rows for, each replacing its own partition.

    Applying several days in one write equals applying them one at a time in date order, because the merged view takes
    each key from its latest load day.  A second delivery on a day, a day that arrives after later ones and a day that
    an interrupted run left half written are all applied; days that are complete are not written again.  A new table
    takes all days without a comparison.  ``in_order`` says that the batches are in order of days over the partitions.
    """
    pending = F.col("load_date").isNotNull()
    if not merge.is_new(batches.sparkSession, table_dir, batches.schema):
        pending = F.col("load_date").isin(merge.changed_batches(batches, table_dir, "load_date"))
    merge.write_batches(batches.where(pending), table_dir, "load_date", in_order)


def replay_day(batches: DataFrame, table_dir: str, load_date) -> None:
    """Apply one load day again; its partition is rewritten with the same rows."""
    merge.write_batches(batches.where(F.col("load_date") == F.lit(load_date)), table_dir, "load_date")


def merged_facts(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """The merged fact: per line key, the consolidation from its latest load day, and that day.

    With the ``schema`` of the batches, a table without rows can be read too.
    """
    table = (spark.read.schema(schema) if schema else spark.read).parquet(table_dir).withColumn("load_date", F.col("load_date").cast("date"))
    return merge.resolve_latest(table, LINE_KEYS, "load_date")


# ---------------------------------------------------------------- unified fact and mart


def unify_facts(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """One line per key on either side, both quantities kept; nothing is filled in from the other side.

    Both inputs come out of aggregations on the line key, so the full outer
    join runs on their existing partitioning.
    """
    p = purchases.select(*LINE_KEYS, "invoice_date", "customer_id", F.col("quantity").alias("purchase_quantity"))
    i = invoices.select(
        *LINE_KEYS, F.col("quantity").alias("invoice_quantity"), "line_total", "price", "price_flag"
    )
    return p.join(i, LINE_KEYS, "full_outer")


def reconcile_facts(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Line keys missing on one side, or matched with different quantities, with a status."""
    p = purchases.select(*LINE_KEYS, F.col("quantity").alias("purchase_quantity"), F.lit(True).alias("_p"))
    i = invoices.select(*LINE_KEYS, F.col("quantity").alias("invoice_quantity"), F.lit(True).alias("_i"))
    status = (
        F.when(F.col("_i").isNull(), "only_purchases")
        .when(F.col("_p").isNull(), "only_invoices")
        .when(~F.col("purchase_quantity").eqNullSafe(F.col("invoice_quantity")), "quantity_mismatch")
    )
    return (
        p.join(i, LINE_KEYS, "full_outer")
        .withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(*LINE_KEYS, "status", "purchase_quantity", "invoice_quantity")
    )


STAR_COLUMNS = [
    "invoice_id", "product_id", "invoice_date", "invoice_month", "customer_id", "customer_type", "item",
    "category", "purchase_quantity", "invoice_quantity", "line_total", "price", "price_flag",
]


def star_fact(unified: DataFrame, customers_now: DataFrame, products_now: DataFrame) -> DataFrame:
    """The unified fact with current customer type, item and category, and the invoice month."""
    cust = customers_now.select("customer_id", "customer_type")
    prod = products_now.select("product_id", "item", "category")
    return (
        unified.join(cust, "customer_id", "left")
        .join(prod, "product_id", "left")
        .withColumn("invoice_month", month_start("invoice_date"))
        .select(*STAR_COLUMNS)
    )


def build_star_mart(
    unified: DataFrame, customers_now: DataFrame, products_now: DataFrame, mart_dir: str
) -> dict[str, DataFrame]:
    """Write the mart: the line fact partitioned by invoice month, current dimensions beside it.

    Returns the three tables read back (``fact``, ``customers``, ``products``).
    """
    spark = unified.sparkSession
    fact_dir = f"{mart_dir.rstrip('/')}/fact_lines"
    fact = star_fact(unified, customers_now, products_now).hint("rebalance", "invoice_month")
    fact.write.mode("overwrite").partitionBy("invoice_month").parquet(fact_dir)
    dims = write_tables({"dim_customers": customers_now, "dim_products": products_now}, mart_dir)
    fact = spark.read.schema(fact.schema).parquet(fact_dir).withColumn("invoice_month", F.col("invoice_month").cast("date"))
    return {"fact": fact.select(*STAR_COLUMNS), "customers": dims["dim_customers"], "products": dims["dim_products"]}


HISTORICAL_COLUMNS = [
    "invoice_id", "product_id", "invoice_date", "customer_id", "customer_type", "item", "category", "list_price",
    "quantity", "line_total", "price_flag",
]


def historical_star_fact(lines: DataFrame, customers_history: DataFrame, products_history: DataFrame) -> DataFrame:
    """Matched lines with the customer type, product attributes and list price of the day of sale.

    The price flag compares the line's exact unit price with the list price of that day, not with today's.
    """
    lines = lines.select(*LINE_KEYS, "invoice_date", "customer_id", "quantity", "line_total")
    typed = attach_as_of(lines, customers_history, "customer_id", "invoice_date", {"customer_type": "customer_type"})
    named = {"item": "item", "category": "category", "price": "list_price"}
    valid = exact_unit_price_valid("line_total", "quantity", "list_price")
    return attach_as_of(typed, products_history, "product_id", "invoice_date", named).withColumn(
        "price_flag", F.when(valid, "valid").otherwise("invalid")
    ).select(*HISTORICAL_COLUMNS)


def build_historical_mart(fact: DataFrame, mart_dir: str) -> DataFrame:
    """Write the historical fact partitioned by invoice month and read it back."""
    path = f"{mart_dir.rstrip('/')}/fact_lines_historical"
    monthly = fact.withColumn("invoice_month", month_start("invoice_date"))
    monthly.hint("rebalance", "invoice_month").write.mode("overwrite").partitionBy("invoice_month").parquet(path)
    return fact.sparkSession.read.schema(monthly.schema).parquet(path).select(*HISTORICAL_COLUMNS)


def load_source_files(files: dict[str, DataFrame], work_dir: str) -> dict[str, DataFrame]:
    """Stage the retailer's files (see ``tillroll.sources.originals``) and build the star mart from them.

    All four tables are staged together; if one of them can't be read to its end, none is, and the mart is not touched.
    """
    spark = files["customers"].sparkSession
    staged = publish(spark, files, f"{work_dir.rstrip('/')}/stage", new_run_id())
    m = RetailModel.from_frames(*[staged[name] for name in ("customers", "products", "purchases", "invoice_items")])
    return build_star_mart(
        unify_facts(m.purchases, m.invoices), current_customers(m.customers_read), current_products(m.products_read),
        f"{work_dir.rstrip('/')}/mart",
    )


# ---------------------------------------------------------------- data tests


@dataclass(frozen=True)
class DataTest:
    """A named rule: rows of ``table`` for which ``failing`` holds are failures.

    ``kind`` is one of not_null, unique, accepted_values, relationships or
    custom; ``unique`` and ``relationships`` are evaluated with aggregation
    and anti joins, the others as row predicates.
    """

    name: str
    table: str
    kind: str
    columns: tuple[str, ...] = ()
    values: tuple[str, ...] = ()
    parent: str = ""
    failing: Column | None = None


def default_data_tests() -> list[DataTest]:
    """Tests of the stage tables: keys, accepted values, references and business rules."""
    return [
        DataTest("customers_key_not_null", "customers", "not_null", ("customer_id",)),
        DataTest("customers_key_unique", "customers", "unique", ("customer_id",)),
        DataTest("customers_type_accepted", "customers", "accepted_values", ("customer_type",), CUSTOMER_TYPES),
        DataTest("products_key_not_null", "products", "not_null", ("product_id",)),
        DataTest("products_key_unique", "products", "unique", ("product_id",)),
        DataTest("purchases_key_unique", "purchases", "unique", ("invoice_id", "product_id")),
        DataTest("invoices_key_unique", "invoices", "unique", ("invoice_id", "product_id")),
        DataTest("invoices_flag_accepted", "invoices", "accepted_values", ("price_flag",), PRICE_FLAGS),
        DataTest("purchases_products", "purchases", "relationships", ("product_id",), parent="products"),
        DataTest("purchases_customers", "purchases", "relationships", ("customer_id",), parent="customers"),
        DataTest("invoices_products", "invoices", "relationships", ("product_id",), parent="products"),
        DataTest(
            "invoices_amount_sign_matches_quantity", "invoices", "custom",
            failing=(F.signum("line_total") * F.signum("quantity") < 0),
        ),
        DataTest(
            "invoices_valid_price_positive", "invoices", "custom",
            failing=(F.col("price_flag") == "valid") & ~(F.col("price") > 0),
        ),
        DataTest("purchases_quantity_not_negative", "purchases", "custom", failing=F.col("quantity") < 0),
    ]


def run_data_tests(tables: dict[str, DataFrame], tests: list[DataTest] | None = None) -> DataFrame:
    """(test_name, table_name, kind, failures, passed) for each test.

    Each table is read once for all of its tests, and once more for every further set of columns that must be unique.
    """
    tests = tests or default_data_tests()
    passes: dict[tuple, list[DataTest]] = {}
    for name in dict.fromkeys(t.table for t in tests):
        own = [t for t in tests if t.table == name]
        unique = list(dict.fromkeys(t.columns for t in own if t.kind == "unique")) or [()]
        for columns in unique:
            passes[name, columns] = [t for t in own if t.kind == "unique" and t.columns == columns]
        passes[name, unique[0]] += [t for t in own if t.kind != "unique"]
    return reduce(lambda a, b: a.unionByName(b), [_run_pass(tables, *key, own) for key, own in passes.items()])


def _run_pass(tables: dict[str, DataFrame], name: str, unique: tuple[str, ...], tests: list[DataTest]) -> DataFrame:
    """Failures of ``tests`` over one table, whose rows are counted by the columns ``unique`` first."""
    df, failing = tables[name], {}
    for i, t in enumerate(tests):
        if t.kind == "unique":
            continue
        if t.kind == "not_null":
            failing[i] = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in t.columns])
        elif t.kind == "accepted_values":
            failing[i] = ~F.col(t.columns[0]).isin(*t.values)
        elif t.kind == "relationships":
            c, known = t.columns[0], f"_known_{i}"
            df = df.join(tables[t.parent].select(c).dropna().distinct().withColumn(known, F.lit(True)), c, "left")
            failing[i] = F.col(c).isNotNull() & F.col(known).isNull()
        elif t.kind == "custom":
            failing[i] = t.failing
        else:
            raise ValueError(f"unknown test kind {t.kind!r}")
    counts = df.groupBy(*unique).agg(
        (F.count(F.lit(1)) - 1).alias("_extra"), *[F.count_if(fails).alias(f"_fails_{i}") for i, fails in failing.items()]
    )
    total = counts.agg(
        *[
            F.coalesce(F.sum(f"_fails_{i}" if i in failing else "_extra"), F.lit(0)).cast("bigint").alias(f"_{i}")
            for i in range(len(tests))
        ]
    )
    rows = [
        F.struct(
            F.lit(t.name).alias("test_name"), F.lit(t.table).alias("table_name"), F.lit(t.kind).alias("kind"),
            F.col(f"_{i}").alias("failures"), (F.col(f"_{i}") == 0).alias("passed"),
        )
        for i, t in enumerate(tests)
    ]
    return total.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- refresh


def refresh(spark: SparkSession, feeds: dict[str, DataFrame], wh_dir: str, delivery: str = "first") -> DataFrame:
    """Refresh all layers from one delivery of the four feeds (as read); returns (layer, table_name, row_count).

    ``delivery`` names the delivery: a refresh that was stopped and is started again under the same name replaces what
    it had written, so nothing counts twice.

    raw: the feeds by delivery and load date.  stage: both dimension histories
    extended by the delivery, both facts merged for the load days not yet
    applied, and the data tests over the stage tables.  mart: the star fact
    and current dimensions.  Each layer reads the previous one back from
    storage.
    """
    from tillroll.operators.quality import flag_price_anomalies

    root = wh_dir.rstrip("/")
    raw = replace_delivery(feeds, f"{root}/raw", delivery)
    histories = {}
    for name, history in (("customers", customer_history), ("products", product_history)):
        table = history(f"{root}/stage/{name}_history")
        table.extend(feeds[name], delivery)
        histories[f"{name}_history"] = table.read(feeds[name])
    invoice_days, purchase_days = invoice_batches(raw["invoice_items"]), purchase_batches(raw["purchases"])
    merge_pending(invoice_days, f"{root}/stage/invoices_merged", in_order=True)
    merge_pending(purchase_days, f"{root}/stage/purchases_merged", in_order=True)
    customers_now = current_dimension(histories["customers_history"], "customer_id", CUSTOMER_TRACKED)
    products_now = current_dimension(histories["products_history"], "product_id", PRODUCT_TRACKED)
    purchases = merged_facts(spark, f"{root}/stage/purchases_merged", purchase_days.schema).drop("load_date")
    merged = merged_facts(spark, f"{root}/stage/invoices_merged", invoice_days.schema).drop("load_date")
    invoices = flag_price_anomalies(merged, products_now)
    stage = {"customers": customers_now, "products": products_now, "purchases": purchases, "invoices": invoices}
    tests = run_data_tests(stage)
    tests.write.mode("overwrite").parquet(f"{root}/stage/data_tests")
    mart = build_star_mart(unify_facts(purchases, invoices), customers_now, products_now, f"{root}/mart")

    def counts(layer: str, tables: dict[str, DataFrame]) -> list[DataFrame]:
        return [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]

    failed = spark.read.parquet(f"{root}/stage/data_tests").agg(
        F.lit("tests").alias("layer"), F.lit("failed_tests").alias("table_name"),
        F.count_if(~F.col("passed")).alias("row_count"),
    )
    frames = counts("raw", raw) + counts("stage", {**histories, "purchases_merged": purchases,
                                                     "invoices_merged": invoices}) + [failed] + counts("mart", mart)
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- reference SQL
# DuckDB reference SQL over the clean model's common table expressions.
# load_date is the UTC calendar date of load_at, computed from epoch microseconds.

_LOAD_DATE = "DATE '1970-01-01' + CAST(floor(epoch_us(load_at) / 86400000000) AS INTEGER)"

APPEND_RAW_LOAD_SQL = f"""
SELECT 'customers' AS table_name, {_LOAD_DATE} AS load_date, COUNT(*) AS row_count FROM customers GROUP BY 2
UNION ALL SELECT 'products', {_LOAD_DATE}, COUNT(*) FROM products GROUP BY 2
UNION ALL SELECT 'purchases', {_LOAD_DATE}, COUNT(*) FROM purchases GROUP BY 2
UNION ALL SELECT 'invoice_items', {_LOAD_DATE}, COUNT(*) FROM invoice_items GROUP BY 2
"""

_CUSTOMER_VERSIONS_CTE = """
, c_rows AS (SELECT DISTINCT customer_id, customer_type, row_seq, load_at FROM rc WHERE customer_id IS NOT NULL),
c_marked AS (
  SELECT *, LAG(row_seq) OVER w AS prev_seq, LAG(customer_type) OVER w AS prev_type
  FROM c_rows WINDOW w AS (PARTITION BY customer_id ORDER BY row_seq)
),
c_versions AS (
  SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_type,
         load_at AS valid_from, LEAD(load_at) OVER w AS valid_to, LEAD(row_seq) OVER w IS NULL AS is_current
  FROM c_marked WHERE prev_seq IS NULL OR customer_type IS DISTINCT FROM prev_type
  WINDOW w AS (PARTITION BY customer_id ORDER BY row_seq)
)
"""

PRODUCT_VERSIONS_CTE_SQL = """
, p_rows AS (SELECT DISTINCT product_id, item, category, price, row_seq, load_at FROM rp WHERE product_id IS NOT NULL),
p_marked AS (
  SELECT *, LAG(row_seq) OVER w AS prev_seq, LAG(item) OVER w AS prev_item, LAG(category) OVER w AS prev_category,
         LAG(price) OVER w AS prev_price
  FROM p_rows WINDOW w AS (PARTITION BY product_id ORDER BY row_seq)
),
p_versions AS (
  SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, item, category, price,
         load_at AS valid_from, LEAD(load_at) OVER w AS valid_to, LEAD(row_seq) OVER w IS NULL AS is_current
  FROM p_marked
  WHERE prev_seq IS NULL OR item IS DISTINCT FROM prev_item OR category IS DISTINCT FROM prev_category
     OR price IS DISTINCT FROM prev_price
  WINDOW w AS (PARTITION BY product_id ORDER BY row_seq)
)
"""

SNAPSHOT_CUSTOMERS_SQL = _BASE + _CUSTOMER_VERSIONS_CTE + "SELECT * FROM c_versions\n"
SNAPSHOT_PRODUCTS_SQL = _BASE + PRODUCT_VERSIONS_CTE_SQL + "SELECT * FROM p_versions\n"
CURRENT_CUSTOMERS_SQL = (
    _BASE + _CUSTOMER_VERSIONS_CTE + "SELECT customer_id, customer_type, valid_from FROM c_versions WHERE is_current\n"
)
CURRENT_PRODUCTS_SQL = (
    _BASE + PRODUCT_VERSIONS_CTE_SQL
    + "SELECT product_id, item, category, price, valid_from FROM p_versions WHERE is_current\n"
)

MERGE_INVOICE_FACTS_SQL = _BASE + f"""
, batches AS (
  SELECT {_LOAD_DATE} AS load_date, invoice_id, product_id,
         CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity,
         CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(28,2)) AS line_total
  FROM ri WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT invoice_id, product_id, quantity, line_total,
       CAST(line_total AS DOUBLE) / CAST(NULLIF(quantity, 0) AS DOUBLE) AS price, load_date
FROM batches
QUALIFY row_number() OVER (PARTITION BY invoice_id, product_id ORDER BY load_date DESC) = 1
"""

MERGE_PURCHASE_FACTS_SQL = _BASE + f"""
, batches AS (
  SELECT {_LOAD_DATE} AS load_date, invoice_id, product_id, invoice_date, customer_id,
         CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity
  FROM rpu
  WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
), deduped AS (
  SELECT * FROM batches
  QUALIFY row_number() OVER (PARTITION BY load_date, invoice_id, product_id
                             ORDER BY invoice_date DESC, customer_id DESC) = 1
)
SELECT invoice_id, product_id, invoice_date, customer_id, quantity, load_date FROM deduped
QUALIFY row_number() OVER (PARTITION BY invoice_id, product_id ORDER BY load_date DESC) = 1
"""

_UNIFIED_CTE = """
, unified AS (
  SELECT COALESCE(p.invoice_id, i.invoice_id) AS invoice_id, COALESCE(p.product_id, i.product_id) AS product_id,
         p.invoice_date, p.customer_id, p.quantity AS purchase_quantity, i.quantity AS invoice_quantity,
         i.line_total, i.price, i.price_flag
  FROM P p FULL OUTER JOIN I i ON p.invoice_id = i.invoice_id AND p.product_id = i.product_id
)
"""

UNIFY_FACTS_SQL = _BASE + _UNIFIED_CTE + "SELECT * FROM unified\n"

RECONCILE_FACTS_SQL = _BASE + """
SELECT COALESCE(p.invoice_id, i.invoice_id) AS invoice_id, COALESCE(p.product_id, i.product_id) AS product_id,
       CASE WHEN i.invoice_id IS NULL THEN 'only_purchases' WHEN p.invoice_id IS NULL THEN 'only_invoices'
            ELSE 'quantity_mismatch' END AS status,
       p.quantity AS purchase_quantity, i.quantity AS invoice_quantity
FROM P p FULL OUTER JOIN I i ON p.invoice_id = i.invoice_id AND p.product_id = i.product_id
WHERE p.invoice_id IS NULL OR i.invoice_id IS NULL OR p.quantity IS DISTINCT FROM i.quantity
"""

BUILD_STAR_MART_SQL = _BASE + _UNIFIED_CTE + _CUSTOMER_VERSIONS_CTE + PRODUCT_VERSIONS_CTE_SQL + """
SELECT u.invoice_id, u.product_id, u.invoice_date, CAST(date_trunc('month', u.invoice_date) AS DATE) AS invoice_month,
       u.customer_id, c.customer_type, p.item, p.category, u.purchase_quantity, u.invoice_quantity,
       u.line_total, u.price, u.price_flag
FROM unified u
LEFT JOIN (SELECT * FROM c_versions WHERE is_current) c ON c.customer_id = u.customer_id
LEFT JOIN (SELECT * FROM p_versions WHERE is_current) p ON p.product_id = u.product_id
"""

HISTORICAL_STAR_MART_SQL = _BASE + _CUSTOMER_VERSIONS_CTE + PRODUCT_VERSIONS_CTE_SQL + """
, placed AS (
  SELECT l.invoice_id, l.product_id, l.invoice_date, l.customer_id, l.quantity, l.line_total,
         COALESCE((SELECT MAX(version) FROM c_versions c
                   WHERE c.customer_id = l.customer_id AND CAST(valid_from AS DATE) <= l.invoice_date), 1) AS c_version,
         COALESCE((SELECT MAX(version) FROM p_versions p
                   WHERE p.product_id = l.product_id AND CAST(valid_from AS DATE) <= l.invoice_date), 1) AS p_version
  FROM lines l
)
SELECT l.invoice_id, l.product_id, l.invoice_date, l.customer_id, c.customer_type, p.item, p.category,
       p.price AS list_price, l.quantity, l.line_total,
       CASE WHEN (l.quantity > 0 AND l.line_total > 0 AND l.line_total <= p.price * l.quantity)
              OR (l.quantity < 0 AND l.line_total < 0 AND l.line_total >= p.price * l.quantity)
            THEN 'valid' ELSE 'invalid' END AS price_flag
FROM placed l
LEFT JOIN c_versions c ON c.customer_id = l.customer_id AND c.version = l.c_version
LEFT JOIN p_versions p ON p.product_id = l.product_id AND p.version = l.p_version
"""
