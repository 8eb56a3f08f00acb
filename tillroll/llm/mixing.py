"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / size of the source`` times in the mix.  Expected copies are summed
along the source, one offset is added for the whole source, and a document is emitted once for each integer that its
stretch of the sum crosses.  Documents lie in order of size, so the words taken stay close to the target: errors of
neighbours cancel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import WORD_RUN, group_key, read_documents, stored, whole_text

MOST_COPIES = 3
#: Parts into which each size class of a source is dealt.  They set the order of documents, so they never change.
PARTS = 1 << 10


def source_targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Share the words of all sources by ``weight``, none above ``most`` times its own ``source_size``.

    ``sources`` has one row per source: ``weight`` and ``source_size``.  What a source can't take is shared among the
    others by weight until none is above its limit.  The sources that fill up first are those with the least size per
    weight, so one pass in that order finds which ones do.  Adds ``target``.
    """
    before = Window.orderBy(F.col("source_size") / F.col("weight"), "source_key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()
    size, weight = F.col("source_size").cast("double"), F.col("weight").cast("double")
    left = F.sum(size).over(everything) - most * F.coalesce(F.sum(size).over(before), F.lit(0.0))
    weight_left = F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))
    full = sources.withColumn("_full", left * weight >= most * size * weight_left)
    open_weight = F.sum(F.when(~F.col("_full"), weight)).over(everything)
    taken = F.coalesce(F.sum(F.when(F.col("_full"), most * size)).over(everything), F.lit(0.0))
    level = (F.sum(size).over(everything) - taken) / open_weight
    return full.withColumn("target", F.when(F.col("_full"), most * size).otherwise(level * weight)).drop("_full")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for sources in code point order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", F.pmod(F.row_number().over(order) - 1, F.lit(cycle)) + 1)


def mix(
    docs: DataFrame, carry: list[str] | None = None, weigh=cyclic_weights, most: float = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with ``size``, ``source_size``, ``target`` and ``copies``.

    ``doc`` holds the columns ``carry``, or all; what it leaves out, such as texts, is not shuffled.

    ``weigh`` adds ``weight`` to a table with one row per ``source``.  Sizes count words.  A source without words has
    target 0 and gives no copies.  Equal input and ``seed`` give equal copies; rows equal in id and text are
    interchangeable.

    Rows of a source are spread over parts by size class and a hash, so that no task holds a whole source.  The rows
    before each part are known from a small table of counts.
    """
    size = F.regexp_count(whole_text(), F.lit(WORD_RUN)).cast("bigint")
    sized = (
        docs.select(F.struct(*(carry or "*")).alias("doc"), "doc_id", "source", "text", size.alias("size"))
        .withColumn("source_key", group_key("source"))
        .withColumn("size_class", F.floor(F.log2(F.col("size") + 1.0)).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(PARTS)).cast("int"))
        .withColumn("tie", F.xxhash64("text"))
        .drop("text")
    )
    keys = ["source_key", "size_class", "part"]
    counts = stored(
        sized.groupBy("source", *keys).agg(F.count("*").alias("rows"), F.sum("size").alias("words")), "mix-counts"
    )
    totals = counts.groupBy("source", "source_key").agg(F.sum("words").alias("source_size"))
    targets = source_targets(weigh(totals), most)
    earlier = Window.partitionBy("source_key").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counts.select(*keys, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
        .join(targets.drop("source", "weight"), "source_key")
        .withColumn("rate", F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0)))
        # A multiple of 2**-16, so that adding it to a whole number is exact.
        .withColumn("offset", F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(65536)) / 65536)
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("size", "doc_id", "tie"))

    def crossed(rows: Column) -> Column:
        return F.floor(rows * F.col("rate") + F.col("offset"))

    return (
        sized.withColumn("place", place)
        .join(starts, keys)
        .withColumn("place", F.col("place") + F.col("start"))
        .withColumn("copies", crossed(F.col("place")) - crossed(F.col("place") - 1))
        .select("doc", "size", "source_size", "target", "copies")
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it has copies, with its own columns."""
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, sources weighing 1, 2 and 3 in turn."""
    return mix(read_documents(spark, folder), carry=["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
