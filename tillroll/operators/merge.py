"""Idempotent incremental upserts without a table format: merge on read.

A merged fact table is a Parquet folder partitioned by the batch it came from
(the load date of a daily batch, or a stream's micro-batch id).  Applying a
batch overwrites only that batch's partition, so

* applying it again (a replay) rewrites the same rows: nothing changes,
* a restart finds the applied batches as partitions and resumes after them,
* a batch costs a write of its own size, not a rewrite of the table.

Reading resolves each key to its row from the latest batch: one aggregation
with ``max(struct(batch, row))`` that Spark pre-aggregates per task.  A
``compact`` of the resolved rows gives a plain table when readers want one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_batches(batches: DataFrame, table_dir: str, batch_col: str, in_order: bool = False) -> None:
    """Upsert one or more batches: each value of ``batch_col`` replaces its own partition only.

    Rows are brought together by batch first, unless they are ``in_order`` of ``batch_col`` over the partitions.
    """
    (
        (batches if in_order else batches.hint("rebalance", batch_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .parquet(table_dir)
    )


def is_new(spark: SparkSession, table_dir: str, schema: StructType) -> bool:
    """Whether nothing was ever written to the table."""
    try:
        spark.read.schema(schema).parquet(table_dir)
    except AnalysisException:
        return True
    return False


def applied_batches(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The batches applied so far, as written; no rows when the table does not exist yet."""
    if is_new(spark, table_dir, schema):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir)


def changed_batches(batches: DataFrame, table_dir: str, batch_col: str) -> list:
    """Values of ``batch_col`` whose rows in the table are missing or differ from ``batches``.

    Rows are compared by their number and a sum of hashes, so a batch that was only partly written or has grown since
    counts as changed.
    """

    def content(df: DataFrame) -> DataFrame:
        row = F.xxhash64(*sorted(c for c in batches.columns if c != batch_col)).cast("decimal(38,0)")
        return df.groupBy(batch_col).agg(F.count("*").alias("n"), F.sum(row).alias("rows"))

    applied = content(applied_batches(batches.sparkSession, table_dir, batches.schema))
    # One row per batch.
    return [r[0] for r in content(batches).join(applied, [batch_col, "n", "rows"], "left_anti").collect()]


def resolve_latest(table: DataFrame, keys: list[str], batch_col: str) -> DataFrame:
    """One row per key: the values from the latest batch holding that key, with that batch value."""
    values = [c for c in table.columns if c not in keys and c != batch_col]
    best = F.max(F.struct(F.col(batch_col), *[F.col(c) for c in values])).alias("_best")
    return table.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in values], F.col(f"_best.{batch_col}").alias(batch_col)
    )


def read_merged(spark: SparkSession, table_dir: str, keys: list[str], batch_col: str) -> DataFrame:
    return resolve_latest(spark.read.parquet(table_dir), keys, batch_col)


def compact(spark: SparkSession, table_dir: str, keys: list[str], batch_col: str, out_dir: str) -> DataFrame:
    """Write the resolved table to ``out_dir`` and return it read back."""
    read_merged(spark, table_dir, keys, batch_col).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
