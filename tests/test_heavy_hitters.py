"""Heavy hitters keep their bounds where items by far outnumber the counters."""

import random
from collections import Counter

import pytest

from tillroll.operators.heavy_hitters import heavy_hitters, summarize


def amounts_with_returns(seed):
    """Many rare items, some large ones, and one whose returns nearly cancel what was sold."""
    rnd = random.Random(seed)
    rows = [(rnd.randrange(5000), rnd.choice([1, 1, 2, -1])) for _ in range(20000)]
    rows += [(10_000 + i, 10 * i) for i in range(1, 60)] + [(20_000, 3000), (20_000, -2990), (30_000, 0)]
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("parts", [1, 5])
def test_bounds_hold_with_few_counters(spark, seed, parts):
    rows, support, error = amounts_with_returns(seed), 0.01, 0.004
    exact = Counter()
    for item, amount in rows:
        exact[item] += amount
    moved = sum(abs(amount) for _, amount in rows)
    df = spark.createDataFrame(rows, "item bigint, amount bigint").repartition(parts)
    found = {r.item: r.amount for r in heavy_hitters(df, support, error).collect()}
    assert {i for i, n in exact.items() if n >= support * moved} <= set(found)
    assert all(exact[i] >= (support - error) * moved and abs(n - exact[i]) <= error * moved for i, n in found.items())
    assert 20_000 not in found


def test_memory_is_fixed_per_task(spark):
    df = spark.range(50_000).selectExpr("id AS item", "IF(id % 2 = 0, 1, -1) * (1 + id % 7) AS amount").repartition(3)
    counters = 100
    assert summarize(df, counters).where("item IS NOT NULL").count() <= 3 * 2 * counters


def test_no_rows(spark):
    assert heavy_hitters(spark.createDataFrame([], "item bigint, amount bigint"), 0.01, 0.001).collect() == []
