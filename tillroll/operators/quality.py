"""Data quality checks that report findings as DataFrames.

None of the checks change data.  Each returns a small report; only the
pipeline's quality gate collects one (a few rows) to decide whether to publish.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_unit_price_valid, month_start, rounded_unit_price, utc_date
from tillroll.operators.joins import attach_to_few
from tillroll.sources.specs import INT_MAX, INT_MIN, MONEY_LIMIT, WAREHOUSE, TableSpec


class QualityGateError(RuntimeError):
    """A check that must pass did not; ``report`` holds the collected findings."""

    def __init__(self, message: str, report: list[dict]):
        super().__init__(message)
        self.report = report


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table and whether it is empty; an empty feed is reported, not an error."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count", (F.col("row_count") == 0).alias("is_empty"))
            for name, df in tables.items()
        ]
    )


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count per (table, column), listing only columns with at least one NULL.

    One aggregation pass per table counts every column at once; ``unpivot``
    turns the single wide row into one row per column.
    """
    frames = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], df.columns, "column_name", "null_count")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "null_count"))
    return _union_all(frames).where(F.col("null_count") > 0)


def find_duplicate_keys(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Key values that occur in more than one row, per table; NULL keys count as one value.

    ``tables`` maps a name to (frame, key columns) with one or two key columns.
    Output columns: table_name, id1, id2 (NULL for one-column keys), row_count.
    """
    frames = []
    for name, (df, keys) in tables.items():
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        id2 = F.col(keys[1]) if len(keys) > 1 else F.lit(None)
        frames.append(
            counted.select(
                F.lit(name).alias("table_name"),
                F.col(keys[0]).cast("bigint").alias("id1"),
                id2.cast("bigint").alias("id2"),
                "row_count",
            )
        )
    return _union_all(frames)


def find_duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row whose key occurs in two or more rows (NULL keys count as one value).

    The repeated keys are found with a pre-aggregated ``groupBy`` and joined
    back null-safely, so a key held by a third of the table is not gathered
    into one window partition.
    """
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(dup[k]) for k in keys])
    return df.join(dup, cond, "left_semi")


def flag_price_anomalies(invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Mark each consolidated invoice line 'valid' or 'invalid' against the product's list price.

    'valid' exactly when the product is known, both prices are present and
    0 < line_total / quantity <= list price (exact, before rounding).  Every
    invoice row is kept.  ``price`` becomes the unit price rounded to cents.
    """
    lookup = products.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("price").alias("_list_price")
    )
    joined = invoices.join(lookup, "product_id", "left")
    valid = exact_unit_price_valid("line_total", "quantity", "_list_price")
    return joined.select(
        "invoice_id",
        "product_id",
        "quantity",
        "line_total",
        rounded_unit_price("line_total", "quantity").alias("price"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("invalid")).alias("price_flag"),
    )


def price_anomaly_extremes(flagged: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n lowest and n highest unrounded unit prices among invalid lines, with list prices.

    A missing unit price sorts above every number; ties go to the smaller
    (invoice_id, product_id).  Each side is a top-n (``TakeOrderedAndProject``),
    so no full sort of the invalid lines happens; the list price lookup joins
    only the 2n winners.
    """
    units = F.when(F.col("quantity") != 0, F.col("quantity").cast("double"))
    invalid = flagged.where(F.col("price_flag") == "invalid").select(
        "invoice_id",
        "product_id",
        (F.col("line_total").cast("double") / units).alias("unit_price"),
        # Quotients of whole numbers are equal wherever the prices are; those of decimal fractions may differ.
        ((F.col("line_total") * 100).cast("double") / units).alias("cents"),
    )
    lowest = invalid.orderBy(F.asc_nulls_last("cents"), "invoice_id", "product_id").limit(n)
    highest = invalid.orderBy(F.desc_nulls_first("cents"), "invoice_id", "product_id").limit(n)
    sides = lowest.withColumn("side", F.lit("lowest")).unionByName(highest.withColumn("side", F.lit("highest")))
    lookup = products.select("product_id", F.col("price").alias("list_price"))
    return attach_to_few(sides, lookup, "product_id").select(
        "side", "invoice_id", "product_id", "unit_price", "list_price"
    )


# The three foreign keys of the clean tables.
FK_NAMES = ("purchases_products", "purchases_customers", "invoices_products")


def find_orphans(purchases: DataFrame, invoices: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose product or customer is absent from the clean dimensions, per foreign key.

    Anti joins, never ``NOT IN``: a NULL parent key matches nothing instead of
    hiding every orphan.  A NULL child id is an orphan too.
    """
    prod_keys = products.select("product_id").where(F.col("product_id").isNotNull())
    cust_keys = customers.select("customer_id").where(F.col("customer_id").isNotNull())

    def orphans(child: DataFrame, col: str, parent: DataFrame, fk: str) -> DataFrame:
        return child.join(parent, col, "left_anti").select(
            F.lit(fk).alias("fk_name"), "invoice_id", "product_id", F.col(col).alias("missing_id")
        )

    return _union_all(
        [
            orphans(purchases, "product_id", prod_keys, "purchases_products"),
            orphans(purchases, "customer_id", cust_keys, "purchases_customers"),
            orphans(invoices, "product_id", prod_keys, "invoices_products"),
        ]
    )


def reference_report(orphans: DataFrame) -> DataFrame:
    """Orphan count and pass/fail per foreign key; all three keys listed, 0 included."""
    spark = orphans.sparkSession
    names = spark.createDataFrame([(n,) for n in FK_NAMES], "check_name string")
    counts = orphans.groupBy(F.col("fk_name").alias("check_name")).agg(F.count(F.lit(1)).alias("orphan_count"))
    return (
        names.join(F.broadcast(counts), "check_name", "left")
        .select("check_name", F.coalesce("orphan_count", F.lit(0).cast("bigint")).alias("orphan_count"))
        .withColumn("passed", F.col("orphan_count") == 0)
    )


def check_references(
    purchases: DataFrame,
    invoices: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    on_fail: str = "raise",
) -> DataFrame:
    """Pass or fail each foreign key by its orphan count.

    With ``on_fail='raise'`` the report is computed (three rows), and a failed
    check raises ``QualityGateError`` carrying it; ``'warn'`` returns the report.
    """
    if on_fail not in ("raise", "warn"):
        raise ValueError("on_fail must be 'raise' or 'warn'")
    report = reference_report(find_orphans(purchases, invoices, customers, products))
    if on_fail == "warn":
        return report
    rows = [r.asDict() for r in report.collect()]
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError(f"referential checks failed: {failed}", rows)
    return report.sparkSession.createDataFrame(rows, report.schema)


def row_rules(spec: TableSpec, int_columns: tuple[str, ...] = ()) -> dict[str, Column]:
    """The rules of a warehouse table that one row can break, by name: true where it does.

    ``int_columns`` are checked against the range of the warehouse's integers, besides those that ``spec`` names.  NULL
    breaks only ``key_not_null``.
    """

    def any_of(conditions: list[Column]) -> Column:
        return F.coalesce(reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions]), F.lit(False))

    rules = {"key_not_null": any_of([F.col(k).isNull() for k in spec.key])}
    if ints := spec.int_columns or int_columns:
        rules["int_range"] = any_of([~F.col(c).between(INT_MIN, INT_MAX) for c in ints])
    for column, most in spec.max_length.items():
        rules[f"{column}_length"] = any_of([F.char_length(column) > most])
    if spec.money_columns:
        # The stored price is NULL where it does not fit, so it is worked out again.
        quantity = F.when(F.col("quantity") != 0, F.col("quantity")).cast("decimal(20,0)")
        price = F.round(F.col("line_total") / quantity, 2)
        rules["money_range"] = any_of([F.abs(c) >= MONEY_LIMIT for c in (F.col("line_total"), price)])
    for column, accepted in spec.accepted.items():
        rules[f"{column.split('_')[-1]}_accepted"] = any_of([~F.col(column).isin(*accepted)])
    return rules


def reference_rules(
    df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """``df`` with one more column per foreign key, and rules over them: true where a non-NULL id has no parent row.

    ``parents`` holds the dimension tables by name; ``fk_products`` names the rule of ``dim_products``.
    """
    rules = {}
    for fk in spec.foreign_keys:
        name = f"fk_{fk.parent.removeprefix('dim_')}"
        known = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).dropna().distinct()
        df = df.join(known.withColumn(f"_{name}", F.lit(True)), fk.column, "left")
        rules[name] = F.col(fk.column).isNotNull() & F.col(f"_{name}").isNull()
    return df, rules


def check_constraints(
    customers: DataFrame, products: DataFrame, purchases: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Violations per (table, rule) of the warehouse rules, every rule listed even at 0.

    Each table is read once: its parents' keys are joined to it, and one aggregation by key counts the broken rules and
    the rows beyond the first of each key.  NULL passes every rule except the key rules.
    """
    tables = {"dim_products": products, "dim_customers": customers, "src_purchases": purchases, "src_invoices": invoices}

    def count(name: str, df: DataFrame) -> DataFrame:
        spec = WAREHOUSE[name]
        joined, references = reference_rules(df, spec, tables)
        rules = row_rules(spec) | references
        per_key = joined.groupBy(*spec.key).agg(
            (F.count(F.lit(1)) - 1).alias("key_unique"), *[F.count_if(broken).alias(rule) for rule, broken in rules.items()]
        )
        names = ["key_unique", *rules]
        total = per_key.agg(*[F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias(r) for r in names])
        return total.unpivot([], names, "rule", "violations").select(F.lit(name).alias("table_name"), "rule", "violations")

    return _union_all([count(name, df) for name, df in tables.items()])


def late_arrivals(rows: DataFrame, table: str, date_col: str, days: int = 7) -> DataFrame:
    """Rows loaded more than ``days`` after their invoice date, per invoice month.

    ``rows`` carries ``date_col`` and ``load_at``; rows without a date are
    not counted.  The delay is the UTC load date minus the invoice date.
    Output: table_name, invoice_month, rows, late_rows, max_delay_days.
    """
    dated = rows.where(F.col(date_col).isNotNull()).select(
        month_start(date_col).alias("invoice_month"),
        F.datediff(utc_date("load_at"), F.col(date_col)).alias("_delay"),
    )
    return dated.groupBy("invoice_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > days).alias("late_rows"),
        F.max("_delay").alias("max_delay_days"),
    ).select(F.lit(table).alias("table_name"), "invoice_month", "rows", "late_rows", "max_delay_days")


# ---------------------------------------------------------------- reference SQL
# DuckDB reference SQL for the checks over the clean model's common table expressions.

from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE

FLAG_PRICE_ANOMALIES_SQL = _BASE + "SELECT * FROM I\n"

CHECK_NOT_EMPTY_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count, COUNT(*) = 0 AS is_empty FROM customers
UNION ALL SELECT 'products', COUNT(*), COUNT(*) = 0 FROM products
UNION ALL SELECT 'purchases', COUNT(*), COUNT(*) = 0 FROM purchases
UNION ALL SELECT 'invoice_items', COUNT(*), COUNT(*) = 0 FROM invoice_items
"""


def _null_profile_sql() -> str:
    tables = {
        "customers": ("rc", ["customer_id", "customer_type", "row_seq", "load_at"]),
        "products": ("rp", ["product_id", "item", "category", "price", "row_seq", "load_at"]),
        "purchases": ("pc", ["invoice_id", "product_id", "invoice_date", "customer_id", "quantity"]),
        "invoices": ("ic", ["invoice_id", "product_id", "quantity", "line_total", "price"]),
    }
    parts = [
        f"SELECT '{name}' AS table_name, '{col}' AS column_name, COUNT(*) FILTER (WHERE {col} IS NULL) AS null_count FROM {cte}"
        for name, (cte, cols) in tables.items()
        for col in cols
    ]
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE null_count > 0\n"


NULL_PROFILE_SELECT_SQL = _null_profile_sql()
PROFILE_NULLS_SQL = _BASE + NULL_PROFILE_SELECT_SQL

DUPLICATE_KEYS_SELECT_SQL = """
SELECT 'customers' AS table_name, customer_id AS id1, CAST(NULL AS BIGINT) AS id2, COUNT(*) AS row_count
FROM rc GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products', product_id, NULL, COUNT(*) FROM rp GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'purchases', invoice_id, product_id, COUNT(*) FROM pc GROUP BY invoice_id, product_id HAVING COUNT(*) > 1
"""
FIND_DUPLICATE_KEYS_SQL = _BASE + DUPLICATE_KEYS_SELECT_SQL

FIND_DUPLICATE_ROWS_SQL = _BASE + """
SELECT r.customer_id, r.customer_type, r.row_seq, r.load_at FROM rc r
WHERE EXISTS (
  SELECT 1 FROM (SELECT customer_id FROM rc GROUP BY customer_id HAVING COUNT(*) > 1) d
  WHERE d.customer_id IS NOT DISTINCT FROM r.customer_id
)
"""

PRICE_ANOMALY_EXTREMES_SQL = _BASE + """
, inv AS (
  SELECT invoice_id, product_id, CAST(line_total AS DOUBLE) / CAST(NULLIF(quantity, 0) AS DOUBLE) AS unit_price
  FROM I WHERE price_flag = 'invalid'
), lo AS (
  SELECT 'lowest' AS side, * FROM inv ORDER BY unit_price ASC NULLS LAST, invoice_id, product_id LIMIT 5
), hi AS (
  SELECT 'highest' AS side, * FROM inv ORDER BY unit_price DESC NULLS FIRST, invoice_id, product_id LIMIT 5
)
SELECT s.side, s.invoice_id, s.product_id, s.unit_price, d.price AS list_price
FROM (SELECT * FROM lo UNION ALL SELECT * FROM hi) s LEFT JOIN D d ON d.product_id = s.product_id
"""

ORPHANS_CTE_SQL = """
, orphans AS (
  SELECT 'purchases_products' AS fk_name, invoice_id, product_id, product_id AS missing_id FROM P
  WHERE NOT EXISTS (SELECT 1 FROM D WHERE D.product_id = P.product_id)
  UNION ALL
  SELECT 'purchases_customers', invoice_id, product_id, customer_id FROM P
  WHERE NOT EXISTS (SELECT 1 FROM C WHERE C.customer_id = P.customer_id)
  UNION ALL
  SELECT 'invoices_products', invoice_id, product_id, product_id FROM I
  WHERE NOT EXISTS (SELECT 1 FROM D WHERE D.product_id = I.product_id)
)
"""

FIND_ORPHANS_SQL = _BASE + ORPHANS_CTE_SQL + "SELECT * FROM orphans\n"

CHECK_REFERENCES_SQL = _BASE + ORPHANS_CTE_SQL + """
SELECT n.check_name, COUNT(o.fk_name) AS orphan_count, COUNT(o.fk_name) = 0 AS passed
FROM (VALUES ('purchases_products'), ('purchases_customers'), ('invoices_products')) n(check_name)
LEFT JOIN orphans o ON o.fk_name = n.check_name
GROUP BY n.check_name
"""

CONSTRAINTS_SELECT_SQL = """
SELECT 'dim_products' AS table_name, 'key_not_null' AS rule, COUNT(*) FILTER (WHERE product_id IS NULL) AS violations FROM D
UNION ALL SELECT 'dim_products', 'item_length', COUNT(*) FILTER (WHERE length(item) > 200) FROM D
UNION ALL SELECT 'dim_products', 'category_length', COUNT(*) FILTER (WHERE length(category) > 100) FROM D
UNION ALL SELECT 'dim_products', 'key_unique', COUNT(*) - COUNT(DISTINCT product_id) - (COUNT(*) FILTER (WHERE product_id IS NULL) > 0)::INT FROM D
UNION ALL SELECT 'dim_customers', 'key_not_null', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM C
UNION ALL SELECT 'dim_customers', 'type_accepted', COUNT(*) FILTER (WHERE customer_type NOT IN ('private', 'wholesaler')) FROM C
UNION ALL SELECT 'dim_customers', 'key_unique', COUNT(*) - COUNT(DISTINCT customer_id) - (COUNT(*) FILTER (WHERE customer_id IS NULL) > 0)::INT FROM C
UNION ALL SELECT 'src_purchases', 'key_not_null', COUNT(*) FILTER (WHERE invoice_id IS NULL OR product_id IS NULL) FROM P
UNION ALL SELECT 'src_purchases', 'key_unique', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT invoice_id, product_id FROM P)) FROM P
UNION ALL SELECT 'src_purchases', 'int_range', COUNT(*) FILTER (WHERE
    invoice_id NOT BETWEEN -2147483648 AND 2147483647 OR product_id NOT BETWEEN -2147483648 AND 2147483647 OR
    customer_id NOT BETWEEN -2147483648 AND 2147483647 OR quantity NOT BETWEEN -2147483648 AND 2147483647) FROM P
UNION ALL SELECT 'src_purchases', 'fk_products', COUNT(*) FROM P WHERE NOT EXISTS (SELECT 1 FROM D WHERE D.product_id = P.product_id)
UNION ALL SELECT 'src_purchases', 'fk_customers', COUNT(*) FROM P WHERE NOT EXISTS (SELECT 1 FROM C WHERE C.customer_id = P.customer_id)
UNION ALL SELECT 'src_invoices', 'key_not_null', COUNT(*) FILTER (WHERE invoice_id IS NULL OR product_id IS NULL) FROM I
UNION ALL SELECT 'src_invoices', 'key_unique', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT invoice_id, product_id FROM I)) FROM I
UNION ALL SELECT 'src_invoices', 'int_range', COUNT(*) FILTER (WHERE
    invoice_id NOT BETWEEN -2147483648 AND 2147483647 OR product_id NOT BETWEEN -2147483648 AND 2147483647 OR
    quantity NOT BETWEEN -2147483648 AND 2147483647) FROM I
UNION ALL SELECT 'src_invoices', 'money_range', COUNT(*) FILTER (WHERE abs(line_total) >= 100000000 OR
    (quantity <> 0 AND abs(line_total) / abs(quantity) >= 99999999.995)) FROM I
UNION ALL SELECT 'src_invoices', 'flag_accepted', COUNT(*) FILTER (WHERE price_flag NOT IN ('valid', 'invalid')) FROM I
UNION ALL SELECT 'src_invoices', 'fk_products', COUNT(*) FROM I WHERE NOT EXISTS (SELECT 1 FROM D WHERE D.product_id = I.product_id)
"""

CHECK_CONSTRAINTS_SQL = _BASE + CONSTRAINTS_SELECT_SQL

LATE_ARRIVALS_SQL = _BASE + """
, dated AS (
  SELECT 'purchases' AS table_name, invoice_date, load_at FROM rpu WHERE invoice_date IS NOT NULL
  UNION ALL
  SELECT 'invoice_items', p.invoice_date, r.load_at FROM ri r JOIN P p USING (invoice_id, product_id)
)
SELECT table_name, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(load_at AS DATE) - invoice_date > 7) AS late_rows,
       CAST(MAX(CAST(load_at AS DATE) - invoice_date) AS INTEGER) AS max_delay_days
FROM dated GROUP BY 1, 2
"""
