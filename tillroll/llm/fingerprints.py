"""Document fingerprints: the k smallest hashes of a text's word shingles.

The k smallest hashes of a set are a uniform sample of it, and those of a union follow from those of its parts.  Two
such sketches therefore estimate resemblance (shared share of the union), containment (share of one text found in the
other) and the number of distinct shingles, and sketches of parts merge into the sketch of the whole.

A shingle is five successive words; a text of one to four words has its whole sequence as only shingle, and a text
without words (NULL and empty included) has an empty sketch, which resembles another empty sketch fully and any
other not at all.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import bind, whole_text, words

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest distinct 64-bit shingle hashes of ``text``, ascending."""

    def hashes(w: Column) -> Column:
        # Positions past the end are NULL, which the hash leaves out: short texts hash their whole sequence.
        last = F.greatest(F.size(w) - width, F.lit(0))
        each = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(width)]))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(each)

    return smallest(bind(words(text), hashes), k)


def smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return smallest(F.concat(a, b), k)


def merge_groups(sketches: DataFrame, keys: list[str], column: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per group of rows, such as all documents of a source.

    Hashes are made distinct and ranked before they are shuffled, so a group that holds most rows sends no more than
    ``k`` hashes from each task.  Groups whose sketches are all empty give no row.
    """
    hashes = sketches.select(*keys, F.explode(column).alias("_hash")).distinct()
    # Ranks within hash ranges first: a large group is spread over tasks before its k smallest meet.
    part = F.pmod(F.xxhash64("_hash"), F.lit(64)).alias("_part")
    for by in ([*keys, "_part"], keys):
        order = Window.partitionBy(*by).orderBy("_hash")
        hashes = hashes.select("*", part) if "_part" not in hashes.columns else hashes
        hashes = hashes.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")
    return hashes.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of all distinct shingles of two texts that both have, 0 to 1."""
    shared = bind(merge(a, b, k), lambda u: F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(shared)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the distinct shingles of ``a`` that ``b`` has too; an empty ``a`` is contained in any text."""

    def share(sample: Column) -> Column:
        own = F.array_intersect(sample, a)
        return F.size(F.array_intersect(own, b)) / F.nullif(F.size(own), F.lit(0))

    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.coalesce(bind(merge(a, b, k), share), F.lit(0.0)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    reach = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def as_text(a: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(docs: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Each document with its sketch, and the text and sketch of the next one in descending ``doc_id`` order.

    The last document is followed by the first; a document alone follows itself.  NULL ids come last, and rows with
    the same id are ordered by a hash of their text.

    Ids are cut into ranges at their quantiles, so that each text is shuffled once and compared within its range.  The
    first document of each range is also sent to the range before it, which it follows.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(
        "doc_id",
        whole_text().alias("text"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("_key"),
    ).withColumn("_number", F.col("_key").cast("double"))
    cuts = keyed.approxQuantile("_number", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        keyed = Bucketizer(splits=splits, inputCol="_number", outputCol="_range").transform(keyed)
    else:
        keyed = keyed.withColumn("_range", F.lit(0.0))
    # At most one row for each range.
    first = sorted(tuple(r) for r in keyed.groupBy("_range").agg(F.max("_key")).collect())
    follows = [(key, first[(i + 1) % len(first)][0]) for i, (_, key) in enumerate(first)]
    border = spark.createDataFrame(follows, "_key bigint, _to double")
    extra = keyed.join(F.broadcast(border), "_key").select("doc_id", "text", "_key", F.col("_to").alias("_range"))
    dealt = (
        keyed.select("doc_id", "text", "_key", "_range", F.lit(0).alias("_extra"))
        .unionByName(extra.withColumn("_extra", F.lit(1)))
        # A whole number: the window below would not recognize a floating point key, and shuffle again.
        .withColumn("_range", F.col("_range").cast("int"))
        .repartition("_range")
        .withColumn("sketch", sketch(F.col("text"), sketch_size))
        .withColumn("_tie", F.xxhash64("text"))
    )
    order = Window.partitionBy("_range").orderBy("_extra", F.desc("_key"), "_tie")
    return (
        dealt.withColumn("next_text", F.lead("text").over(order))
        .withColumn("next_sketch", F.lead("sketch").over(order))
        .where("_extra = 0")
        .select("doc_id", "text", "sketch", "next_text", "next_sketch")
    )


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``docs`` comes from ``with_next``, with a column ``edited`` added.  The next document serves as a text that has
    nothing to do with the first.
    """
    return docs.withColumn("edited_sketch", sketch(F.col("edited"))).select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
        containment(F.col("edited_sketch"), F.col("sketch")).alias("edited_within"),
    )
