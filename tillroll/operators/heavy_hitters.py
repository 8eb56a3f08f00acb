"""The items with the largest sums, found in one pass with little memory.

Each task keeps a fixed number of counters.  When more items turn up, all counters are lowered until enough of them are
free again (the Misra-Gries summary), so a sum is never overestimated and falls short by no more than what was taken off.
Positive and negative amounts are counted apart, since a summary only bounds sums that grow.  Summaries of tasks add up,
and so do their errors: in all, at most the total of absolute amounts divided by the number of counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize, ship_library


def lowered(items: np.ndarray, amounts: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums per item, lowered until at most ``counters`` are above zero, and by how much."""
    items, at = np.unique(items, return_inverse=True)
    sums, taken = np.zeros(len(items), np.int64), 0
    np.add.at(sums, at, amounts)
    if len(sums) > counters:
        taken = int(np.partition(sums, -counters - 1)[-counters - 1])
    return items[sums > taken], sums[sums > taken] - taken, taken


def summarize(amounts: DataFrame, counters: int) -> DataFrame:
    """Summaries of ``amounts`` (``item``, ``amount``, both bigint and not NULL), one per task.

    Rows with an ``item`` hold one of its counters as ``amount``, negative for negative amounts.  Rows without one hold
    the total of absolute amounts as ``moved``, and as ``short`` what the counters of positive amounts were lowered by.
    """
    ship_library(amounts.sparkSession)
    schema = pa.schema([(c, pa.int64()) for c in ("item", "amount", "moved", "short")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = {sign: (np.empty(0, np.int64), np.empty(0, np.int64)) for sign in (1, -1)}
        short, moved = {1: 0, -1: 0}, 0
        for batch in batches:
            items, values = batch["item"].to_numpy(), batch["amount"].to_numpy()
            moved += int(np.abs(values).sum())
            for sign, (known, sums) in kept.items():
                some = values * sign > 0
                every = np.concatenate([known, items[some]]), np.concatenate([sums, values[some] * sign])
                *kept[sign], taken = lowered(*every, counters)
                short[sign] += taken
        for sign, (items, sums) in kept.items():
            none = np.zeros(len(items), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (items, sums * sign, none, none)], schema=schema)
        yield pa.RecordBatch.from_pylist([{"item": None, "amount": 0, "moved": moved, "short": short[1]}], schema=schema)

    return amounts.select("item", "amount").mapInArrow(count, "item bigint, amount bigint, moved bigint, short bigint")


def heavy_hitters(amounts: DataFrame, support: float, error: float) -> DataFrame:
    """``item`` and estimated ``amount`` of the items whose amounts sum up to a share of ``support`` or more.

    Shares are of the total of all absolute amounts, and estimates are off by at most ``error`` of it.  Every item with
    at least ``support`` is found, none with less than ``support - error``.
    """
    # A few thousand rows per task at most, read twice below.
    summaries = materialize(summarize(amounts, int(np.ceil(1 / error))))
    whole = summaries.agg(F.sum("moved").alias("moved"), F.sum("short").alias("short"))
    sums = summaries.where("item IS NOT NULL").groupBy("item").agg(F.sum("amount").alias("amount"))
    enough = (F.col("moved") > 0) & (F.col("amount") + F.col("short") >= F.lit(Decimal(str(support))) * F.col("moved"))
    # One row.
    return sums.join(F.broadcast(whole), enough).select("item", "amount")
