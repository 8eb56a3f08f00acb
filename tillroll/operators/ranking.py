"""Order statistics without single-partition windows.

A window with no ``partitionBy`` (a global running sum, a whole-table rank)
pulls every row into one task, and a window partitioned by a low-cardinality
column (a dozen categories) does the same per category.  The helpers here cut
each group into value ranges whose bounds come from ``percentile_approx``,
work inside the ranges in parallel, and add per-range offsets from a table
with one row per (group, range).  Ties always fall in one range, because the
range of a value is a function of the value.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

# One value range per group for this many rows of input.
ROWS_PER_RANGE = 1_000_000
DEFAULT_RANGES = None


def _group_window(group_cols: list[str]) -> Window:
    return Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()


def _bounds_up_to(bounds: Column, value: Column, ranges: int) -> Column:
    """How many of the sorted ``bounds`` are no larger than ``value``.

    Looks at every ``step``-th bound first and then at the ``step`` bounds from there on, so the work per row grows with
    the square root of the number of ranges.
    """
    step = math.isqrt(ranges) + 1
    every = F.sequence(F.lit(0), F.lit(ranges - 2), F.lit(step))
    passed = F.size(F.filter(every, lambda i: F.get(bounds, i) <= value))
    start = F.greatest(passed - 1, F.lit(0)) * step
    return F.transform(F.array(start), lambda i: i + F.size(F.filter(F.slice(bounds, i + 1, step), lambda b: b <= value)))[0]


def with_value_range(df: DataFrame, group_cols: list[str], value_col: str, ranges: int | None) -> DataFrame:
    """Adds ``_range``: which of ``ranges`` value ranges of its group the row's value falls in.

    ``df`` should be materialized (see ``tillroll.session.materialize``).
    ``ranges=None`` sizes the ranges from the row count (cheap on a
    materialized frame): one range per ``ROWS_PER_RANGE`` rows, so each
    (group, range) window stays bounded however large the table is.
    Bounds are quantiles from ``percentile_approx``, ``ranges - 1`` values per
    group.  They are materialized before the join, so every task, and every
    recomputation after a lost executor, assigns a value to the same range.
    Equal values always share a range.
    """
    if ranges is None:
        ranges = -(-df.count() // ROWS_PER_RANGE)
    if ranges <= 1:
        return df.withColumn("_range", F.lit(0))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.groupBy(*group_cols).agg(F.percentile_approx(F.col(value_col), probs, 10 * ranges).alias("_bounds"))
    if group_cols:
        ranged = df.join(materialize(bounds), group_cols)
    else:
        # One row, put into the plan as it is.
        values = bounds.first()["_bounds"]
        if values is None:
            return df.withColumn("_range", F.lit(0))
        literal = F.array(*[F.lit(v) for v in values]).cast(f"array<{dict(df.dtypes)[value_col]}>")
        ranged = df.withColumn("_bounds", literal)
    position = _bounds_up_to(F.col("_bounds"), F.col(value_col), ranges)
    return ranged.withColumn("_range", F.coalesce(position, F.lit(0))).drop("_bounds")


def cumulative_by_value(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    weight: Column | None = None,
    ranges: int | None = DEFAULT_RANGES,
) -> DataFrame:
    """Per distinct (group, value): the weight at that value and the weight strictly below it.

    Returns ``group_cols + [value_col, 'weight_at', 'weight_below',
    'weight_total']``, where weight_total is the group's whole weight.  With
    ``weight=None`` each row weighs 1, so weight_below is the number of rows
    with a smaller value (the 0-based rank of the value's first row).
    Rows with a NULL value are ignored.
    """
    w = F.lit(1).cast("bigint") if weight is None else weight
    at = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.sum(w).alias("weight_at"))
    )
    ranged = with_value_range(materialize(at), group_cols, value_col, ranges)

    within = Window.partitionBy(*group_cols, "_range").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_below", F.coalesce(F.sum("weight_at").over(within), F.lit(0)))

    totals = ranged.groupBy(*group_cols, "_range").agg(F.sum("weight_at").alias("_range_weight"))
    before = _group_window(group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_range",
        F.coalesce(F.sum("_range_weight").over(before), F.lit(0)).alias("_offset"),
        F.sum("_range_weight").over(_group_window(group_cols)).alias("weight_total"),
    )
    if not group_cols:
        # One row per value range: at most ``ranges`` rows.
        offsets = F.broadcast(offsets)
    return local.join(offsets, group_cols + ["_range"]).select(
        *group_cols,
        value_col,
        "weight_at",
        (F.col("_offset") + F.col("_local_below")).alias("weight_below"),
        "weight_total",
    )


def exact_percentile(
    df: DataFrame, group_cols: list[str], value_col: str, q: float, ranges: int | None = DEFAULT_RANGES
) -> DataFrame:
    """The linearly interpolated q-quantile of ``value_col`` per group, exactly.

    With a group's values sorted v0..v(n-1) and h = (n-1)q, the result is
    v(floor h) + (h - floor h)(v(floor h + 1) - v(floor h)), computed in exact
    decimal arithmetic for decimal values.  Returns ``group_cols +
    ['percentile', 'n']``.  No group's values are ever gathered in one place:
    ranks come from ``cumulative_by_value`` and only the two order statistics
    per group are picked out.
    """
    pos = cumulative_by_value(df, group_cols, value_col, None, ranges)
    h = (F.col("weight_total") - 1).cast("decimal(20,0)") * F.lit(Decimal(str(q)))
    k = F.floor(h).cast("bigint")
    pos = pos.withColumn("_k", k).withColumn("_frac", h - F.floor(h)).withColumn(
        "_k1", F.least(F.col("_k") + 1, F.col("weight_total") - 1)
    )

    def holds(rank: str) -> Column:
        return (F.col("weight_below") <= F.col(rank)) & (F.col(rank) < F.col("weight_below") + F.col("weight_at"))

    # Exactly one distinct value of a group holds rank k, and one holds k + 1 (or k at the top).
    picked = pos.groupBy(*group_cols).agg(
        F.max(F.when(holds("_k"), F.col(value_col))).alias("_lo"),
        F.max(F.when(holds("_k1"), F.col(value_col))).alias("_hi"),
        F.max("_frac").alias("_frac"),
        F.max("weight_total").alias("n"),
    )
    return picked.select(
        *group_cols,
        (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("percentile"),
        "n",
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    spread_col: str,
    spread: int = 16,
) -> DataFrame:
    """The first k rows of each group under ``order``, numbered 1..k in column ``rank``.

    ``order`` must be a total order (end it with a unique tie-break).  Rows
    are first ranked inside (group, hash(spread_col) mod spread) sub-groups,
    and only each sub-group's first k rows reach the final per-group ranking,
    so a group with millions of rows is spread over ``spread`` tasks and the
    last step sees at most k * spread rows per group.
    """
    sub = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spread))
    shortlist = (
        df.withColumn("_sub", sub)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_sub").orderBy(*order)))
        .where(F.col("_r") <= k)
        .drop("_r", "_sub")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return shortlist.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def sequence_within_key(
    df: DataFrame, key: str, order_col: str, cols: list[str], ranges: int | None = DEFAULT_RANGES
) -> DataFrame:
    """Adds each row's 1-based position within its key and its neighbours' values, by ``order_col``.

    New columns: ``_position``, ``_has_prev``, ``_has_next`` and, for each c
    in ``cols``, ``_prev_c`` and ``_next_c``.  ``order_col`` must be unique
    within a key and non-NULL.  A window over a whole key would put a key that
    holds a third of all rows into one task; instead the order column is cut
    into ranges (bounds from one ``percentile_approx``, broadcast as a single
    row), neighbours are found inside (key, range) windows, and the rows at
    range edges take their neighbours from a table with one row per (key,
    range), whose windows hold at most ``ranges`` rows per key.
    """
    ranged = with_value_range(materialize(df), [], order_col, ranges)
    inner = Window.partitionBy(key, "_range").orderBy(order_col)
    local = ranged.select(
        "*",
        F.row_number().over(inner).alias("_pos_in"),
        F.lag(order_col).over(inner).alias("_lag_order"),
        F.lead(order_col).over(inner).alias("_lead_order"),
        *[F.lag(c).over(inner).alias(f"_lag_{c}") for c in cols],
        *[F.lead(c).over(inner).alias(f"_lead_{c}") for c in cols],
    )
    payload = [F.col(order_col).alias("o"), *[F.col(c).alias(c) for c in cols]]
    edges = ranged.groupBy(key, "_range").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*payload)).alias("_first"),
        F.max(F.struct(*payload)).alias("_last"),
    )
    by_range = Window.partitionBy(key).orderBy("_range")
    edges = edges.select(
        key,
        "_range",
        F.coalesce(F.sum("_n").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(by_range).alias("_prev_edge"),
        F.lead("_first").over(by_range).alias("_next_edge"),
    )
    joined = local.join(edges, [key, "_range"])
    inside_prev = F.col("_lag_order").isNotNull()
    inside_next = F.col("_lead_order").isNotNull()
    out = joined.select(
        *df.columns,
        (F.col("_before") + F.col("_pos_in")).alias("_position"),
        (inside_prev | F.col("_prev_edge").isNotNull()).alias("_has_prev"),
        (inside_next | F.col("_next_edge").isNotNull()).alias("_has_next"),
        *[F.when(inside_prev, F.col(f"_lag_{c}")).otherwise(F.col(f"_prev_edge.{c}")).alias(f"_prev_{c}") for c in cols],
        *[F.when(inside_next, F.col(f"_lead_{c}")).otherwise(F.col(f"_next_edge.{c}")).alias(f"_next_{c}") for c in cols],
    )
    return out
