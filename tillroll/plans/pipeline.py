"""The daily batch pipeline: extract, clean, gate and publish.

``run_pipeline`` is one Spark application.  Every step writes its tables to a
stage folder of the run and the next step reads them back, so a lost executor
costs one step, not the whole lineage.  Publishing is gated on the referential
checks and happens for all four tables together: the tables are written into
the run's own folder and only then is the run appended to the output's
manifest, an append-only log of published runs.  Readers take the newest
manifest entry, so a failed or stopped run is never visible and a rerun
replaces, never appends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality as Q
from tillroll.operators.dedupe import dedupe_customers, dedupe_products, dedupe_purchases
from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE
from tillroll.plans.model import RetailModel
from tillroll.sources.specs import WAREHOUSE
from tillroll.sources.stage import new_run_id, publish, read_published, row_counts
from tillroll.sources.text import header_line, read_csv_typed, write_csv

STAGES = ("main", "nulls", "duplicates", "anomaly")
TABLES = ("customers", "products", "purchases", "invoices")
# Published table names for the clean customers, products, purchases and invoices.
PUBLISHED = {
    "customers": "dim_customers",
    "products": "dim_products",
    "purchases": "src_purchases",
    "invoices": "src_invoices",
}
REPORT_SCHEMA = "stage string, table_name string, subject string, finding_count bigint"


def extracted_tables(model: RetailModel) -> dict[str, DataFrame]:
    """The extract stage's tables: customers and products as read, both facts consolidated.

    Building all four frames resolves every feed first, so a missing feed
    raises before anything is written.
    """
    return {
        "customers": model.customers_read,
        "products": model.products_read,
        "purchases": model.purchases_consolidated,
        "invoices": model.invoices_consolidated,
    }


def extract(model: RetailModel, stage_root: str) -> dict[str, DataFrame]:
    """Read the four feeds, consolidate the facts and write stage ``main``; returns the staged tables.

    A feed that turns out to be unreadable stops the run, and the stage stays as it was.
    """
    return write_stage(extracted_tables(model), f"{stage_root}/main")


def write_stage(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Stage ``tables`` together, or none of them, in place of what ``folder`` held before."""
    return publish(next(iter(tables.values())).sparkSession, tables, folder, new_run_id())


@dataclass
class CleanResult:
    tables: dict[str, DataFrame]
    report: DataFrame


def clean(extracted: dict[str, DataFrame], stage_root: str, on_fail: str = "raise") -> CleanResult:
    """Null profile, deduplication, price flags and referential checks, in that order.

    Each step writes its stage; the findings come back as one report with
    columns (stage, table_name, subject, finding_count).  With
    ``on_fail='raise'`` a failed referential check raises ``QualityGateError``
    after the report is complete.
    """
    if on_fail not in ("raise", "warn"):
        raise ValueError("on_fail must be 'raise' or 'warn'")
    spark = extracted["customers"].sparkSession

    nulls = Q.profile_nulls(extracted).select(
        F.lit("nulls").alias("stage"), "table_name", F.col("column_name").alias("subject"),
        F.col("null_count").alias("finding_count"),
    )
    staged = write_stage(extracted, f"{stage_root}/nulls")

    dup_keys = Q.find_duplicate_keys(
        {
            "customers": (staged["customers"], ["customer_id"]),
            "products": (staged["products"], ["product_id"]),
            "purchases": (staged["purchases"], ["invoice_id", "product_id"]),
        }
    )
    dup_names = spark.createDataFrame([(t,) for t in ("customers", "products", "purchases")], "table_name string")
    dups = (
        dup_names.join(dup_keys.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")), "table_name", "left")
        .select(
            F.lit("duplicates").alias("stage"), "table_name", F.lit("duplicate_keys").alias("subject"),
            F.coalesce("n", F.lit(0).cast("bigint")).alias("finding_count"),
        )
    )
    deduped = write_stage(
        {
            "customers": dedupe_customers(staged["customers"]),
            "products": dedupe_products(staged["products"]),
            "purchases": dedupe_purchases(staged["purchases"]),
            "invoices": staged["invoices"],
        },
        f"{stage_root}/duplicates",
    )

    flagged = dict(deduped)
    flagged["invoices"] = Q.flag_price_anomalies(deduped["invoices"], deduped["products"])
    clean_tables = write_stage(flagged, f"{stage_root}/anomaly")
    anomalies = clean_tables["invoices"].agg(
        F.lit("anomaly").alias("stage"), F.lit("invoices").alias("table_name"), F.lit("invalid").alias("subject"),
        F.count_if(F.col("price_flag") == "invalid").alias("finding_count"),
    )

    refs = Q.reference_report(
        Q.find_orphans(
            clean_tables["purchases"], clean_tables["invoices"], clean_tables["customers"], clean_tables["products"]
        )
    ).select(
        F.lit("references").alias("stage"),
        F.split("check_name", "_").getItem(0).alias("table_name"),
        F.col("check_name").alias("subject"),
        F.col("orphan_count").alias("finding_count"),
    )

    # The report is a few dozen rows; collecting it once keeps the gate and the result consistent.
    rows = nulls.unionByName(dups).unionByName(anomalies).unionByName(refs).collect()
    report = spark.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)
    failed = [r["subject"] for r in rows if r["stage"] == "references" and r["finding_count"] > 0]
    if failed and on_fail == "raise":
        raise Q.QualityGateError(f"referential checks failed: {failed}", [r.asDict() for r in rows])
    return CleanResult(clean_tables, report)


def published_tables(clean_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four published tables: the clean tables, products without list price."""
    return {
        "dim_customers": clean_tables["customers"],
        "dim_products": clean_tables["products"].drop("price"),
        "src_purchases": clean_tables["purchases"],
        "src_invoices": clean_tables["invoices"],
    }


def run_pipeline(spark: SparkSession, raw_dir: str, out_dir: str, on_fail: str = "raise") -> DataFrame:
    """Extract, clean and publish; returns (table_name, row_count) of the published tables.

    With ``on_fail='raise'`` a failed referential check stops the run before
    anything is published and earlier published output stays as it was.
    """
    run_id = new_run_id()
    run_root = f"{out_dir.rstrip('/')}/runs/{run_id}"
    extracted = extract(RetailModel(spark, raw_dir), f"{run_root}/stage")
    try:
        result = clean(extracted, f"{run_root}/stage", on_fail)
    except Q.QualityGateError as exc:
        spark.createDataFrame(exc.report, REPORT_SCHEMA).write.mode("overwrite").json(f"{run_root}/report")
        raise
    result.report.write.mode("overwrite").json(f"{run_root}/report")
    published = publish(spark, published_tables(result.tables), out_dir, run_id)
    return row_counts(published)


def stage_row_counts(spark: SparkSession, stage_root: str) -> DataFrame:
    """(stage, table_name, row_count) of every stage table, read back from storage."""
    out = None
    for stage in STAGES:
        counts = row_counts(read_published(spark, f"{stage_root}/{stage}"), stage=stage)
        out = counts if out is None else out.unionByName(counts)
    return out


def _typed(df: DataFrame, table: str) -> DataFrame:
    spec = WAREHOUSE[table]
    return df.select([F.col(c).cast(t).alias(c) for c, t in spec.columns])


def load_typed_tables(clean_tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Conform the clean tables to the warehouse types and load all four, or none.

    ``check_constraints`` runs first; any violation means nothing is written.
    Returns (table_name, row_count of the source rows, loaded).
    """
    spark = clean_tables["customers"].sparkSession
    violations = Q.check_constraints(
        clean_tables["customers"], clean_tables["products"], clean_tables["purchases"], clean_tables["invoices"]
    ).agg(F.sum("violations")).collect()[0][0]
    sources = published_tables(clean_tables)
    loaded = violations == 0
    if loaded:
        typed = {name: _typed(df, name) for name, df in sources.items()}
        publish(spark, typed, target_dir, new_run_id())
    return row_counts(sources).select("table_name", "row_count", F.lit(loaded).alias("loaded"))


# Folder names of the CSV export of the clean customers, products, purchases and invoices.
EXPORT_NAMES = {"customers": "customers", "products": "products", "purchases": "purchases", "invoices": "invoices"}


def export_clean_csv(clean_tables: dict[str, DataFrame], export_dir: str) -> DataFrame:
    """Export each clean table (products without list price) as CSV in its own folder.

    Returns (table_name, header, row_count) where row_count is read back from
    the export with the declared types.
    """
    spark = clean_tables["customers"].sparkSession
    tables = dict(clean_tables)
    tables["products"] = tables["products"].drop("price")
    rows = []
    counts = []
    for name, df in tables.items():
        folder = f"{export_dir.rstrip('/')}/{EXPORT_NAMES[name]}"
        write_csv(df, folder)
        back = read_csv_typed(spark, folder, df.schema)
        rows.append((name, header_line(spark, folder, df.columns)))
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    headers = spark.createDataFrame(rows, "table_name string, header string")
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return headers.join(union, "table_name").select("table_name", "header", "row_count")


# ---------------------------------------------------------------- reference SQL
# DuckDB reference SQL for the pipeline's row-count reports.

EXTRACT_SOURCES_SQL = _BASE + """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM rc
UNION ALL SELECT 'products', COUNT(*) FROM rp
UNION ALL SELECT 'purchases', COUNT(*) FROM pc
UNION ALL SELECT 'invoices', COUNT(*) FROM ic
"""

WRITE_STAGE_SQL = _BASE + """
SELECT s.stage, t.table_name, t.row_count FROM (VALUES ('main'), ('nulls')) s(stage),
  (SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM rc UNION ALL SELECT 'products', COUNT(*) FROM rp
   UNION ALL SELECT 'purchases', COUNT(*) FROM pc UNION ALL SELECT 'invoices', COUNT(*) FROM ic) t
UNION ALL
SELECT s.stage, t.table_name, t.row_count FROM (VALUES ('duplicates'), ('anomaly')) s(stage),
  (SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM C UNION ALL SELECT 'products', COUNT(*) FROM D
   UNION ALL SELECT 'purchases', COUNT(*) FROM P UNION ALL SELECT 'invoices', COUNT(*) FROM I) t
"""

RUN_PIPELINE_SQL = _BASE + """
SELECT 'dim_customers' AS table_name, COUNT(*) AS row_count FROM C
UNION ALL SELECT 'dim_products', COUNT(*) FROM D
UNION ALL SELECT 'src_purchases', COUNT(*) FROM P
UNION ALL SELECT 'src_invoices', COUNT(*) FROM I
"""

EXPORT_CLEAN_CSV_SQL = _BASE + """
SELECT 'customers' AS table_name, 'customer_id,customer_type' AS header, COUNT(*) AS row_count FROM C
UNION ALL SELECT 'products', 'product_id,item,category', COUNT(*) FROM D
UNION ALL SELECT 'purchases', 'invoice_id,product_id,invoice_date,customer_id,quantity', COUNT(*) FROM P
UNION ALL SELECT 'invoices', 'invoice_id,product_id,quantity,line_total,price,price_flag', COUNT(*) FROM I
"""

LOAD_TYPED_TABLES_SQL = _BASE + ", constraints AS (" + Q.CONSTRAINTS_SELECT_SQL + """)
, gate AS (SELECT SUM(violations) = 0 AS loaded FROM constraints)
SELECT 'dim_customers' AS table_name, (SELECT COUNT(*) FROM C) AS row_count, (SELECT loaded FROM gate) AS loaded
UNION ALL SELECT 'dim_products', (SELECT COUNT(*) FROM D), (SELECT loaded FROM gate)
UNION ALL SELECT 'src_purchases', (SELECT COUNT(*) FROM P), (SELECT loaded FROM gate)
UNION ALL SELECT 'src_invoices', (SELECT COUNT(*) FROM I), (SELECT loaded FROM gate)
"""

CLEAN_TABLES_REPORT_SQL = _BASE + Q.ORPHANS_CTE_SQL + """
, dup_keys AS (""" + Q.DUPLICATE_KEYS_SELECT_SQL + """)
SELECT 'nulls' AS stage, table_name, column_name AS subject, null_count AS finding_count
FROM (""" + Q.NULL_PROFILE_SELECT_SQL + """)
UNION ALL
SELECT 'duplicates', t.table_name, 'duplicate_keys', COUNT(d.table_name)
FROM (VALUES ('customers'), ('products'), ('purchases')) t(table_name)
LEFT JOIN dup_keys d ON d.table_name = t.table_name
GROUP BY t.table_name
UNION ALL
SELECT 'anomaly', 'invoices', 'invalid', COUNT(*) FILTER (WHERE price_flag = 'invalid') FROM I
UNION ALL
SELECT 'references', split_part(n.check_name, '_', 1), n.check_name, COUNT(o.fk_name)
FROM (VALUES ('purchases_products'), ('purchases_customers'), ('invoices_products')) n(check_name)
LEFT JOIN orphans o ON o.fk_name = n.check_name
GROUP BY n.check_name
"""
