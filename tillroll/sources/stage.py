"""Typed stage tables: each pipeline step's tables written as Parquet and read back.

Reading a step's output back from storage, instead of carrying its lineage
forward, is what lets a long pipeline survive a lost executor: a failed task
re-reads a written file rather than recomputing every earlier step.

Tables that belong together are published: each run writes them into a folder of
its own and only then appends itself to a manifest.  Readers take the newest
entry, so they see all tables of a run or none, and a rerun replaces what they see.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "run_id string, published_at timestamp_ntz, folder string, tables string"


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table to ``folder/<name>`` (replacing it) and return the tables read back."""
    out = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = df.sparkSession.read.schema(df.schema).parquet(path)
    return out


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}") for n in names}


def _manifest(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/_manifest"


def publish(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, run_id: str) -> dict[str, DataFrame]:
    """Write ``tables`` into the run's folder, then append the run to the manifest.

    Until the manifest row is written the run is invisible, so the tables are
    published together or not at all.
    """
    folder = f"{out_dir.rstrip('/')}/runs/{run_id}/tables"
    written = write_tables(tables, folder)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entry = spark.createDataFrame([(run_id, now, folder, ",".join(tables))], MANIFEST_SCHEMA)
    entry.write.mode("append").json(_manifest(out_dir))
    return written


def read_published(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of the newest published run under ``out_dir``."""
    try:
        latest = (
            spark.read.schema(MANIFEST_SCHEMA)
            .json(_manifest(out_dir))
            .orderBy(F.desc("published_at"), F.desc("run_id"))
            .limit(1)
            .collect()
        )
    except AnalysisException:
        latest = []
    if not latest:
        raise FileNotFoundError(f"nothing published under {out_dir}")
    return read_tables(spark, latest[0]["folder"], latest[0]["tables"].split(","))


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def row_counts(tables: dict[str, DataFrame], **labels: str) -> DataFrame:
    """One row per table: the label columns, table_name and row_count, as one lazy union."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            *[F.lit(v).alias(k) for k, v in labels.items()], F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
