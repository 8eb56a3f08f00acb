"""How quality filters overlap, and what each of them costs in any order.

Documents arrive as a stream of files that is drained in micro-batches.  Every document is marked with the filters that
it fails, and each part of the corpus (its source, say) counts documents by the set of filters failed: a few dozen
counters, from which the effect of every order of filters follows without looking at a document again.

One filter drops texts that a document with a smaller id has too, which later files may change.  A keyed table holds
the first document seen for each text.  Every other document counts as a copy at once; when a smaller id arrives, the
earlier first document's count is taken back and entered again as that of a copy.  All steps of a micro-batch are
written under its number, so a batch that is repeated after a stop replaces what it had written.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillroll.llm.corpus import read_documents, stored, whole_text, words
from tillroll.operators import merge
from tillroll.session import new_run_dir

BATCH = "batch_id"
COUNTERS = "part string, failed int, good boolean, toxic boolean, n bigint, batch_id bigint"
#: Micro-batches in which one run drains the corpus.
MICRO_BATCHES = 8


def text_filters() -> dict[str, Column]:
    """Failure conditions by letter, over ``text`` and its words ``w``: short, repetitive, shouting, with symbols."""
    capitals = F.regexp_count("text", F.lit("[A-Z]"))
    return {
        "A": F.size("w") < 50,
        "B": 100 * F.size(F.array_distinct("w")) < 65 * F.size("w"),
        "C": 100 * capitals > 5 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def mark_documents(docs: DataFrame, labels: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """``key`` of the text, and ``first``: ``id``, ``part``, bits of the filters ``failed``, ``good`` and ``toxic``."""
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    marked = (
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), whole_text().alias("text"))
        .withColumn("w", words(F.col("text")))
        .select("doc_id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("key"), failed.alias("failed"))
    )
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return marked.join(known, "doc_id", "left").select(
        "key",
        F.struct(
            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("id"),
            "part",
            "failed",
            *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
        ).alias("first"),
    )


def count_batch(marked: DataFrame, work_dir: str, batch: int, copy_bit: int) -> None:
    """Enter one micro-batch into the counters and the table of first documents below ``work_dir``."""
    spark = marked.sparkSession
    marked = stored(marked, "filter-marks")

    def counts(docs: DataFrame, n: int, copy: bool) -> DataFrame:
        failed = F.col("first.failed").bitwiseOR(copy_bit) if copy else F.col("first.failed")
        return docs.select("first.part", failed.alias("failed"), "first.good", "first.toxic", F.lit(n).alias("n"))

    table = StructType(marked.schema.fields).add(BATCH, LongType())
    firsts = marked.groupBy("key").agg(F.min("first").alias("first"))
    earlier = merge.applied_batches(spark, f"{work_dir}/firsts", table).where(F.col(BATCH) < batch)
    earlier = earlier.join(firsts.select("key"), "key", "left_semi").groupBy("key").agg(F.min("first").alias("earlier"))
    changed = firsts.join(earlier, "key", "left").where("earlier IS NULL OR first < earlier")
    changed = stored(changed, "filter-firsts")
    displaced = changed.where("earlier IS NOT NULL").select(F.col("earlier").alias("first"))
    deltas = [
        counts(marked, 1, True),
        # The first document of a text is no copy; the one that it displaces has become one.
        counts(changed, -1, True), counts(changed, 1, False),
        counts(displaced, -1, False), counts(displaced, 1, True),
    ]
    total = deltas[0]
    for d in deltas[1:]:
        total = total.union(d)
    total = total.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))
    number = F.lit(batch).cast("bigint").alias(BATCH)
    merge.write_batches(total.select("*", number), f"{work_dir}/counters", BATCH)
    merge.write_batches(changed.select("key", "first", number), f"{work_dir}/firsts", BATCH)


def drain_documents(
    docs: DataFrame, labels: DataFrame, work_dir: str, filters: dict[str, Column] | None = None
) -> DataFrame:
    """Drain the stream ``docs`` into the counters below ``work_dir``, and return them by part and filters failed.

    A second call with the same ``work_dir`` goes on where the first one ended, with what has arrived since.
    """
    filters = filters or text_filters()

    def apply(batch: DataFrame, number: int) -> None:
        count_batch(mark_documents(batch, labels, filters), work_dir, number, 1 << len(filters))

    query = (
        docs.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    counters = merge.applied_batches(docs.sparkSession, f"{work_dir}/counters", StructType.fromDDL(COUNTERS))
    return counters.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")).where("n <> 0")


def every_order(counters: DataFrame, letters: str) -> DataFrame:
    """What each filter removes at each step of every order, per part; ``letters`` name the bits of ``failed``.

    All is worked out from the counters, at most ``2 ** len(letters) * 4`` rows a part.
    """
    orders = F.array(*[F.lit("".join(p)) for p in permutations(letters)])

    def bit(letter: Column) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for i, c in enumerate(letters) for x in (c, 1 << i)]), letter)

    steps = F.transform(
        F.sequence(F.lit(1), F.lit(len(letters))),
        lambda i: F.struct(
            i.alias("step"),
            F.substring("filter_order", i, F.lit(1)).alias("letter"),
            F.aggregate(
                F.sequence(F.lit(0), i - 1), F.lit(0),
                lambda bits, j: F.when(j > 0, bits.bitwiseOR(bit(F.substring("filter_order", j, F.lit(1))))).otherwise(bits),
            ).alias("before"),
        ),
    )
    cells = (
        counters.select("*", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(steps).alias("s"))
        .select("part", "filter_order", "s.*", "failed", "good", "toxic", "n")
        .withColumn("own", bit(F.col("letter")))
    )
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def documents(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0)).cast("bigint")

    table = cells.groupBy("part", "filter_order", "step", "letter").agg(
        documents(~gone & ~fails).alias("kept"),
        documents(~gone & fails).alias("removed"),
        documents(gone & fails).alias("redundant"),
        documents(F.col("failed") == F.col("own")).alias("unique_fails"),
        documents(~gone & fails & F.col("good")).alias("good_lost"),
        documents(~gone & fails & F.col("toxic")).alias("toxic_lost"),
    )
    # One row for each part and filter.
    shares = table.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return table.join(shares, ["part", "letter"]).drop("letter")


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The effect of five filters on every source, in all 120 orders.

    NULL texts read as empty and NULL sources as the source with an empty name; a NULL id is larger than all others.  Of
    rows equal in id and text, one counts as the first.  Sources without documents have no rows.
    """
    stored_docs = read_documents(spark, folder)
    files = -(-len(stored_docs.inputFiles()) // MICRO_BATCHES)
    # As a pattern, the path may name one file as well as a folder of files.
    stream = spark.readStream.schema(stored_docs.schema).option("maxFilesPerTrigger", max(1, files))
    counters = drain_documents(
        stream.parquet(f"{folder}/{{documents.parquet}}"), spark.read.parquet(f"{folder}/labels.parquet"),
        new_run_dir(spark, "filter-audit"),
    )
    return every_order(stored(counters, "filter-counters"), "ABCDE").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
