"""Loading what meets the warehouse rules, and setting the rest aside with the rules it breaks.

One bad row need not stop a load.  Every row gets a list of the rules that it breaks; rows with an empty list are loaded
and the others are kept whole, list included, so that they can be mended and loaded later.  Dimensions are decided
first: a fact of a quarantined customer or product would have no parent, so it is quarantined too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quality import reference_rules, row_rules
from tillroll.plans.clean_tables_sql import CLEAN_TABLES_SQL as _BASE
from tillroll.plans.pipeline import published_tables
from tillroll.session import materialize
from tillroll.sources.specs import WAREHOUSE
from tillroll.sources.stage import new_run_id, publish

PREFIX = "quarantined_"


def judge(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each warehouse table's source rows with ``broken_rules``, the names of the rules that a row breaks."""
    judged, loaded = {}, {}
    for name in sorted(tables, key=lambda n: len(WAREHOUSE[n].foreign_keys)):
        spec, df = WAREHOUSE[name], tables[name]
        columns = df.columns
        df, references = reference_rules(df, spec, loaded)
        rules = row_rules(spec, int_columns=spec.key) | references
        broken = F.array_compact(F.array(*[F.when(fails, F.lit(rule)) for rule, fails in rules.items()]))
        judged[name] = df.select(*columns, broken.alias("broken_rules"))
        if not spec.foreign_keys:
            # Facts refer to what is loaded, so a dimension is judged once and for all.
            judged[name] = materialize(judged[name])
            loaded[name] = judged[name].where(F.size("broken_rules") == 0)
    return judged


def load_with_quarantine(clean_tables: dict[str, DataFrame], target_dir: str) -> dict[str, DataFrame]:
    """Load the rows that meet all rules under the warehouse types, and write the others to tables of their own.

    Returns the eight tables read back: the four of the warehouse and, named ``quarantined_...``, the rows left out of
    each with their ``broken_rules``.  All are published together; a rerun replaces all of them.
    """
    out = {}
    for name, df in judge(published_tables(clean_tables)).items():
        good = F.size("broken_rules") == 0
        out[name] = df.where(good).select([F.col(c).cast(t).alias(c) for c, t in WAREHOUSE[name].columns])
        out[PREFIX + name] = df.where(~good)
    return publish(clean_tables["customers"].sparkSession, out, target_dir, new_run_id())


def quarantine_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, the row's key as ``id1`` and ``id2``, and ``rule``: one row per quarantined row and broken rule."""
    frames = []
    for name, spec in WAREHOUSE.items():
        ids = [F.col(k).cast("bigint") for k in spec.key] + [F.lit(None).cast("bigint")]
        frames.append(
            tables[PREFIX + name].select(
                F.lit(name).alias("table_name"), ids[0].alias("id1"), ids[1].alias("id2"), F.explode("broken_rules").alias("rule")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


# DuckDB reference SQL over the clean model's common table expressions.
_INT = "NOT BETWEEN -2147483648 AND 2147483647"
LOAD_WITH_QUARANTINE_SQL = _BASE + f"""
, bad_products AS (
  SELECT product_id, 'key_not_null' AS rule FROM D WHERE product_id IS NULL
  UNION ALL SELECT product_id, 'int_range' FROM D WHERE product_id {_INT}
  UNION ALL SELECT product_id, 'item_length' FROM D WHERE length(item) > 200
  UNION ALL SELECT product_id, 'category_length' FROM D WHERE length(category) > 100
),
bad_customers AS (
  SELECT customer_id, 'key_not_null' AS rule FROM C WHERE customer_id IS NULL
  UNION ALL SELECT customer_id, 'int_range' FROM C WHERE customer_id {_INT}
  UNION ALL SELECT customer_id, 'type_accepted' FROM C WHERE customer_type NOT IN ('private', 'wholesaler')
),
good_products AS (SELECT product_id FROM D WHERE NOT EXISTS (SELECT 1 FROM bad_products b WHERE b.product_id IS NOT DISTINCT FROM D.product_id)),
good_customers AS (SELECT customer_id FROM C WHERE NOT EXISTS (SELECT 1 FROM bad_customers b WHERE b.customer_id IS NOT DISTINCT FROM C.customer_id))
SELECT 'dim_products' AS table_name, product_id AS id1, CAST(NULL AS BIGINT) AS id2, rule FROM bad_products
UNION ALL SELECT 'dim_customers', customer_id, NULL, rule FROM bad_customers
UNION ALL SELECT 'src_purchases', invoice_id, product_id, 'int_range' FROM P
  WHERE invoice_id {_INT} OR product_id {_INT} OR customer_id {_INT} OR quantity {_INT}
UNION ALL SELECT 'src_purchases', invoice_id, product_id, 'fk_products' FROM P
  WHERE NOT EXISTS (SELECT 1 FROM good_products g WHERE g.product_id = P.product_id)
UNION ALL SELECT 'src_purchases', invoice_id, product_id, 'fk_customers' FROM P
  WHERE NOT EXISTS (SELECT 1 FROM good_customers g WHERE g.customer_id = P.customer_id)
UNION ALL SELECT 'src_invoices', invoice_id, product_id, 'int_range' FROM I
  WHERE invoice_id {_INT} OR product_id {_INT} OR quantity {_INT}
UNION ALL SELECT 'src_invoices', invoice_id, product_id, 'money_range' FROM I
  WHERE abs(line_total) >= 100000000 OR (quantity <> 0 AND abs(line_total) / abs(quantity) >= 99999999.995)
UNION ALL SELECT 'src_invoices', invoice_id, product_id, 'fk_products' FROM I
  WHERE NOT EXISTS (SELECT 1 FROM good_products g WHERE g.product_id = I.product_id)
"""
