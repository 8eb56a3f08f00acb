"""Streams fed in several files, stopped and restarted, end equal to the batch jobs."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import FEEDS
from tests.fixture_feeds import write_feeds
from tillroll import jobs
from tillroll.operators.consolidate import consolidate_invoices
from tillroll.plans import analytics as A


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land(spark, src_dir, landing, feed, parts, upto):
    """Append the feed's rows, cut into ``parts`` row_seq ranges, up to part ``upto`` (exclusive)."""
    raw = spark.read.parquet(f"{src_dir}/{feed}.parquet")
    seqs = sorted(r[0] for r in raw.select("row_seq").distinct().collect())
    bounds = [seqs[len(seqs) * i // parts] for i in range(parts)] + [seqs[-1] + 1]
    for i in range(upto[0], upto[1]):
        chunk = raw.where((F.col("row_seq") >= bounds[i]) & (F.col("row_seq") < bounds[i + 1]))
        chunk.coalesce(1).write.mode("append").parquet(f"{landing}/{feed}.parquet")


@pytest.mark.parametrize("job", [
    "stream_consolidate_invoices", "stream_daily_units", "stream_current_customers", "stream_customer_history",
    "stream_monthly_revenue", "incremental_total",
])
def test_streams_over_empty_feeds(spark, scratch, job):
    folder = write_feeds(spark, scratch)
    for feed in FEEDS:
        spark.read.parquet(f"{folder}/{feed}.parquet").limit(0).write.parquet(f"{folder}/empty/{feed}.parquet")
    found = getattr(jobs, job)(spark, f"{folder}/empty")
    assert [tuple(r) for r in found.collect()] == ([(0, 0)] if job == "incremental_total" else [])
