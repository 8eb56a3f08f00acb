"""Order statistics against brute force on rows the test builds, ties and NULLs included."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators.ranking import cumulative_by_value, exact_percentile, top_k_per_group, with_value_range
from tillroll.plans import analytics as A
from tillroll.plans.model import RetailModel


def _values(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = rnd.choice(["a", "b", "c"]) if i % 50 else "hot"
        value = None if i % 97 == 0 else Decimal(rnd.choice([1, 2, 2, 3, 5, 8, 13, 40, -4])) + Decimal(rnd.randint(0, 3)) / 4
        rows.append((i, group, value))
    return rows


@pytest.mark.parametrize("ranges", [2, 3, 40])
@pytest.mark.parametrize("groups", [[], ["g"]])
def test_value_ranges_are_ordered_and_keep_equal_values_together(spark, ranges, groups):
    rnd = random.Random(5)
    rows = [(rnd.choice("ab"), rnd.randint(-50, 500)) for _ in range(2000)] + [("a", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = with_value_range(df, groups, "v", ranges).collect()
    assert sorted((r.g, r.v is None, r.v or 0) for r in got) == sorted((g, v is None, v or 0) for g, v in rows)
    for group in {r.g for r in got} if groups else [None]:
        ranged = sorted({(r.v, r._range) for r in got if r.v is not None and group in (None, r.g)})
        assert len(ranged) == len({v for v, _ in ranged})
        assert [n for _, n in ranged] == sorted(n for _, n in ranged)
        assert group == "empty" or len({n for _, n in ranged}) == ranges


@pytest.mark.parametrize("ranges", [1, 4, 16])
def test_cumulative_by_value_matches_brute_force(spark, ranges):
    rows = _values()
    df = spark.createDataFrame(rows, "id int, g string, v decimal(18,2)")
    got = {
        (r["g"], r["v"]): (r["weight_at"], r["weight_below"], r["weight_total"])
        for r in cumulative_by_value(df, ["g"], "v", F.col("v"), ranges).collect()
    }
    for (g, v), (at, below, total) in got.items():
        same = [x for _, gg, x in rows if gg == g and x is not None]
        assert at == sum(x for x in same if x == v)
        assert below == sum(x for x in same if x < v)
        assert total == sum(same)
    assert len(got) == len({(g, v) for _, g, v in rows if v is not None})


@pytest.mark.parametrize("q", [0.9, 0.5, 0.0, 1.0])
def test_exact_percentile_matches_linear_interpolation(spark, q):
    rows = _values(seed=11)
    df = spark.createDataFrame(rows, "id int, g string, v decimal(18,2)")
    got = {r["g"]: (r["percentile"], r["n"]) for r in exact_percentile(df, ["g"], "v", q, ranges=4).collect()}
    for g in {g for _, g, _ in rows}:
        vals = sorted(v for _, gg, v in rows if gg == g and v is not None)
        h = (len(vals) - 1) * Decimal(str(q))
        k = int(h)
        hi = vals[min(k + 1, len(vals) - 1)]
        expected = vals[k] + (h - k) * (hi - vals[k])
        assert got[g][1] == len(vals)
        assert got[g][0] == expected


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y"]), i, rnd.randint(0, 6)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, id int, q int")
    got = sorted(
        (r["g"], r["rank"], r["id"])
        for r in top_k_per_group(df, ["g"], [F.desc("q"), F.asc("id")], 5, "id", spread=4).collect()
    )
    expected = []
    for g in ("x", "y"):
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        expected += [(g, i + 1, r[1]) for i, r in enumerate(best)]
    assert got == sorted(expected)


def test_approximate_reports_keep_their_bounds(spark):
    m = RetailModel(spark, data_dir("sf0.01"))
    exact = {r["month"]: r["active_customers"] for r in A.monthly_active_customers(m.purchases).collect()}
    est = {r["month"]: r["active_customers_est"] for r in A.approx_monthly_active_customers(m.purchases).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    revenue = A._product_line_totals(m.lines, m.products).collect()
    by_cat = {}
    for r in revenue:
        by_cat.setdefault(r["category"], []).append(r["line_total"])
    for r in A.approx_category_percentile(m.lines, m.products).collect():
        vals = sorted(by_cat[r["category"]])
        n = len(vals)
        assert r["products"] == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["perc_90_est"]]
        assert any(abs(rank - 0.9 * n) <= 0.01 * n + 1 for rank in ranks)

    items = m.items_read.where("product_id IS NOT NULL")
    units = {r[0]: r[1] or 0 for r in items.groupBy("product_id").agg(F.sum("quantity")).collect()}
    total = sum(abs(r[0]) for r in items.where("quantity IS NOT NULL").select("quantity").collect())
    got = {r["product_id"]: r["units_est"] for r in A.top_products_by_units(m.items_read).collect()}
    assert all(pid in got for pid, u in units.items() if u >= 0.01 * total)
    assert all(units[pid] >= 0.005 * total and abs(est - units[pid]) <= 0.001 * total for pid, est in got.items())


@pytest.mark.parametrize("quantities, reported", [([990, -985, 3], {1: 990}), ([0, 0, 0], {}), ([5, -5, None], {1: 5})])
def test_returns_add_to_the_units_moved(spark, quantities, reported):
    items = spark.createDataFrame(list(enumerate(quantities, 1)), "product_id bigint, quantity bigint")
    assert {r[0]: r[1] for r in A.top_products_by_units(items).collect()} == reported


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_sequence_within_key_matches_brute_force(spark, ranges):
    from tillroll.operators.ranking import sequence_within_key

    rnd = random.Random(5)
    # One hot key holds half of the rows.
    rows = [("hot" if i % 2 else rnd.choice("abc"), i * 3 + rnd.randint(0, 2), rnd.choice(["p", "q", None])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    got = {(r["k"], r["o"]): r for r in sequence_within_key(df, "k", "o", ["v"], ranges).collect()}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        for i, r in enumerate(seq):
            g = got[(k, r[1])]
            assert g["_position"] == i + 1
            assert g["_has_prev"] == (i > 0) and g["_has_next"] == (i < len(seq) - 1)
            assert g["_prev_v"] == (seq[i - 1][2] if i > 0 else None)
            assert g["_next_v"] == (seq[i + 1][2] if i < len(seq) - 1 else None)
