"""Type 2 dimension history and the current dimension derived from it.

A feed row opens a new version of its key when a tracked value differs from
the key's previous row (ordered by load sequence, NULL equal to NULL); re-sent
unchanged rows open nothing.  Exact repeats (same row_seq) are collapsed by a
pre-aggregated ``dropDuplicates`` first; neighbours in load order come from
range-cut windows, never from one window over a whole key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tillroll.functions.columns import utc_date
from tillroll.operators import merge
from tillroll.operators.ranking import sequence_within_key


def snapshot_dimension(rows: DataFrame, key: str, tracked: list[str], ranges: int | None = None) -> DataFrame:
    """Versions (key, version, tracked..., valid_from, valid_to, is_current) of a dimension feed.

    ``rows`` carries ``key``, the tracked columns, ``row_seq`` and ``load_at``.
    Rows with a NULL key are ignored.  valid_from is the load time of the
    row opening the version; valid_to is the next version's valid_from.
    Neighbouring rows are found with ``sequence_within_key``, so a key with a
    very long history is spread over many tasks.
    """
    distinct = rows.where(F.col(key).isNotNull()).dropDuplicates([key, "row_seq"]).select(
        key, *tracked, "row_seq", "load_at"
    )
    seq = sequence_within_key(distinct, key, "row_seq", tracked, ranges)
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in tracked])
    opened = seq.where(~F.col("_has_prev") | changed).select(key, *tracked, "row_seq", "load_at")
    versions = sequence_within_key(opened, key, "row_seq", ["load_at"], ranges)
    return versions.select(
        key,
        F.col("_position").cast("int").alias("version"),
        *tracked,
        F.col("load_at").alias("valid_from"),
        F.col("_next_load_at").alias("valid_to"),
        (~F.col("_has_next")).alias("is_current"),
    )


def current_dimension(history: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """One row per key: its current version's tracked values and valid_from."""
    return history.where(F.col("is_current")).select(key, *tracked, "valid_from")


def attach_as_of(rows: DataFrame, history: DataFrame, key: str, day: str, attributes: dict[str, str]) -> DataFrame:
    """``rows`` with the attributes that were in force for their ``key`` on their ``day``.

    ``attributes`` maps columns of ``history`` to their names in the result.  In force is the highest version that began
    on that day (in UTC) or before; days before all versions get version 1, and keys without history get NULLs.

    Of the versions that began on one day, only the highest can ever be in force after it, so a key has at most one for
    each day.  They travel as one array per key: the join adds no rows and needs no window, and a key that many rows
    share is spread by Spark like in any other join.
    """
    began, values = utc_date("valid_from"), [F.col(c).alias(n) for c, n in attributes.items()]
    version = F.struct("version", began.alias("began"), *values).alias("v")
    daily = history.select(key, version).groupBy(key, "v.began").agg(F.max("v").alias("v"), F.min("v").alias("first"))
    versions = daily.groupBy(key).agg(F.collect_list("v").alias("_versions"), F.min("first").alias("_first"))
    begun = F.array_max(F.filter("_versions", lambda v: v.began <= F.col(day)))
    joined = rows.join(versions, key, "left").withColumn("_v", F.coalesce(begun, F.col("_first")))
    return joined.select(*rows.columns, *[F.col(f"_v.{n}").alias(n) for n in attributes.values()])


def version_updates(
    current: DataFrame, new_rows: DataFrame, key: str, tracked: list[str], ranges: int | None = None
) -> DataFrame:
    """The versions that one more load opens, closes or confirms, for the keys that it has new rows of.

    ``current`` holds the current version of (at least) these keys, with ``last_seq``, the load sequence of the key's
    last row so far.  Rows up to that number have been seen and change nothing.  Each current version takes part in the
    comparison as the row before the new ones, so an unchanged record opens nothing.  Returns the columns of
    ``snapshot_dimension`` and ``last_seq``; versions that were closed before are not touched.
    """
    rows = new_rows.where(F.col(key).isNotNull()).dropDuplicates([key, "row_seq"])
    seen = current.select(key, "last_seq")
    fresh = rows.join(seen, key, "left").where("last_seq IS NULL OR row_seq > last_seq").select(
        key, *tracked, "row_seq", "load_at", F.lit(None).cast("int").alias("_base")
    )
    seeds = current.join(fresh.select(key).distinct(), key, "left_semi").select(
        key, *tracked, F.col("last_seq").alias("row_seq"), F.col("valid_from").alias("load_at"), F.col("version").alias("_base")
    )
    seq = sequence_within_key(seeds.unionByName(fresh), key, "row_seq", tracked, ranges)
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in tracked])
    opened = seq.where(~F.col("_has_prev") | changed).select(key, *tracked, "row_seq", "load_at")
    keys = seq.groupBy(key).agg(F.max("_base").alias("_base"), F.max("row_seq").alias("last_seq"))
    versions = sequence_within_key(opened, key, "row_seq", ["load_at"], ranges)
    return versions.join(keys, key).select(
        key,
        (F.col("_position") + F.coalesce(F.col("_base") - 1, F.lit(0))).cast("int").alias("version"),
        *tracked,
        F.col("load_at").alias("valid_from"),
        F.col("_next_load_at").alias("valid_to"),
        (~F.col("_has_next")).alias("is_current"),
        "last_seq",
    )


class StoredHistory:
    """A dimension's history in a table that every load extends.

    A load appends the versions that it opens and, closed, the ones that they follow; it reads only the current versions
    of its own keys and never rewrites what earlier loads have written.  Of the rows of one version, the one with the
    greatest ``last_seq`` counts.  Loads come in order of ``row_seq``.  The last load may be applied again under its name,
    which replaces what it had written, so a load that was cut off is neither lost nor counted twice.
    """

    def __init__(self, table_dir: str, key: str, tracked: list[str]):
        self.table_dir, self.key, self.tracked = table_dir, key, tracked

    def _table(self, rows: DataFrame) -> DataFrame:
        """What all loads have written so far; ``rows``, a feed, tells the types."""
        types = rows.schema
        fields = [types[self.key], StructField("version", IntegerType()), *[types[c] for c in self.tracked]]
        fields += [StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType())]
        fields += [StructField("is_current", BooleanType()), StructField("last_seq", LongType()), StructField("load", StringType())]
        return merge.applied_batches(rows.sparkSession, self.table_dir, StructType(fields))

    def extend(self, rows: DataFrame, load: str) -> None:
        """Apply ``rows`` of the feed (the key, tracked columns, ``row_seq`` and ``load_at``) as the load named ``load``."""
        earlier = self._table(rows).where(F.col("load") != load).join(rows.select(self.key).distinct(), self.key, "left_semi")
        values = ["version", "last_seq", *self.tracked, "valid_from"]
        latest = earlier.groupBy(self.key).agg(F.max(F.struct(*values)).alias("_v")).select(self.key, "_v.*")
        updates = version_updates(latest, rows, self.key, self.tracked)
        merge.write_batches(updates.withColumn("load", F.lit(load)), self.table_dir, "load")

    def read(self, rows: DataFrame) -> DataFrame:
        """The history as ``snapshot_dimension`` gives it over all loads; ``rows``, the feed, is not read."""
        versions = merge.resolve_latest(self._table(rows).drop("load"), [self.key, "version"], "last_seq")
        return versions.select(self.key, "version", *self.tracked, "valid_from", "valid_to", "is_current")
