"""Quality rules with limits that adapt to each language and source.

Fixed rules reject texts that are too short or repeat themselves.  The other limits follow the corpus: for every
language and source a quantile sketch of each measure is kept, and a document is rejected when a measure lies far
above what is usual where it comes from.

The sketch is a histogram over logarithmic bins.  Counts of equal bins add up, so sketches of parts, sources or
languages merge exactly, in any order, and reruns give the same limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import SPACE_RUN, SPACES, bind, group_key, read_documents, stored, whole_text, words

#: Everything but the symbols # * $ % & | < >
NO_SYMBOLS = "[^#*$%&|<>]+"
FEWEST_WORDS = 50
MOST_REPEATED = 0.5
#: Measures held against adaptive limits, with the distance above the upper quartile that is always allowed.
SLACK = {"symbols_per_char": 0.02, "repeated_lines": 0.2, "repeated_words": 0.1, "word_length": 3.0}
#: A document is out of line beyond the upper quartile plus this many times the spread between the quartiles.
SPREADS = 3.0
#: With so many documents, a source's own quartiles count half and those of its language the other half; more documents
#: give them more weight.  Languages are weighed against the whole corpus in the same way.
HALF_WEIGHT = 10
#: Bins per factor e, which bounds the relative error of a quantile at about 1 %.
BINS = 50


def repeated_words(w: Column, width: int = 3) -> Column:
    """Words of ``w`` that lie in a window of ``width`` words found at least twice, the first one included."""

    def covered(h: Column) -> Column:
        """Sort windows by hash to find twins, then add up what each twin covers beyond the one before it."""

        def twins(s: Column) -> Column:
            return F.filter(
                s, lambda e, i: (F.get(s, i - 1)["hash"] == e["hash"]) | (F.get(s, i + 1)["hash"] == e["hash"])
            )

        def more(acc: Column, at: Column) -> Column:
            return F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(width), at - acc["last"])).alias("n"))

        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        starts = F.sort_array(F.transform(bind(placed, twins), lambda e: e["at"]))
        none = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            F.aggregate(starts, none, more, lambda acc: acc["n"])
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(width)])
    )
    return F.when(F.size(w) < width, F.lit(0)).otherwise(bind(windows, covered))


def measures(text: Column) -> Column:
    """Counts of one text as a struct; a text without words has zeros."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = bind(
        words(text),
        lambda w: F.struct(F.size(w).cast("bigint").alias("words"), repeated_words(w).cast("bigint").alias("repeated")),
    )
    return bind(
        counted,
        lambda c: F.struct(
            c["words"].alias("n_words"),
            F.length(F.regexp_replace(text, SPACE_RUN, "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace(text, NO_SYMBOLS, "")).cast("bigint").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            bind(lines, F.size).cast("bigint").alias("n_lines"),
            c["repeated"].alias("n_repeat_words"),
        ),
    )


def shares(m: Column) -> dict[str, Column]:
    """The measures that adaptive limits apply to; 0 for texts without words."""

    def ratio(a: str, b: str) -> Column:
        return F.coalesce(m[a] / F.nullif(m[b], F.lit(0)), F.lit(0.0))

    return {
        "symbols_per_char": ratio("n_symbols", "word_chars"),
        "repeated_lines": ratio("n_dup_lines", "n_lines"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
        "word_length": ratio("word_chars", "n_words"),
    }


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (m["n_words"] < FEWEST_WORDS) | (m["n_repeat_words"] > MOST_REPEATED * m["n_words"])


def value_sketch(measured: DataFrame) -> DataFrame:
    """Rows per language, source, measure and bin of documents that pass the fixed rules: the mergeable sketch."""
    m = F.col("measures")
    values = F.array(*[F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in shares(m).items()])
    return (
        measured.where(~base_failed(m))
        .select("lang_key", "source_key", F.explode(values).alias("v"))
        .select("lang_key", "source_key", "v.measure", F.round(F.log1p(F.col("v.value") * 1000) * BINS).alias("bin"))
        .groupBy("lang_key", "source_key", "measure", "bin")
        .agg(F.count("*").alias("n"))
    )


def quartiles(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """Merge sketches to one per ``keys`` and measure, and read its quartiles: q1, q3 and the number of values."""
    by = [*keys, "measure"]
    total = Window.partitionBy(*by)
    upto = total.orderBy("bin")
    value = F.expm1(F.col("bin") / BINS) / 1000
    return (
        sketch.groupBy(*by, "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("upto", F.sum("n").over(upto))
        .withColumn("n", F.sum("n").over(total))
        .groupBy(*by)
        .agg(
            F.min(F.when(F.col("upto") >= 0.25 * F.col("n"), value)).alias("q1"),
            F.min(F.when(F.col("upto") >= 0.75 * F.col("n"), value)).alias("q3"),
            F.max("n").alias("values"),
        )
    )


def toward(own: Column, wider: Column, documents: Column) -> Column:
    """A quartile of a group, drawn toward that of the wider group the more, the fewer ``documents`` it rests on."""
    return (documents * own + HALF_WEIGHT * wider) / (documents + HALF_WEIGHT)


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """One row per language and source: struct ``limits`` with the highest accepted value of each measure."""
    sketch = stored(value_sketch(measured), "quality-sketch")
    own = quartiles(sketch, ["lang_key", "source_key"])
    language = quartiles(sketch, ["lang_key"]).select("lang_key", "measure", F.struct("q1", "q3", "values").alias("wide"))
    corpus = quartiles(sketch, []).select("measure", F.struct("q1", "q3").alias("widest"))

    def weighed(name: str) -> Column:
        wide = toward(F.col("wide")[name], F.col("widest")[name], F.col("wide.values"))
        return toward(F.col(name), wide, F.col("values")).alias(name)

    slack = F.create_map(*[F.lit(x) for kv in SLACK.items() for x in kv])
    # One row per measure in the last table.
    limits = own.join(language, ["lang_key", "measure"]).join(F.broadcast(corpus), "measure")
    limits = limits.withColumn("q", F.struct(weighed("q1"), weighed("q3")))
    highest = F.col("q.q3") + SPREADS * (F.col("q.q3") - F.col("q.q1")) + slack[F.col("measure")]
    return limits.groupBy("lang_key", "source_key").agg(
        *[F.max(F.when(F.col("measure") == k, highest)).alias(f"most_{k}") for k in SLACK]
    )


def measure(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """Columns ``keep`` of ``docs`` beside each document's measures and the keys of its language and source."""
    return docs.select(
        *keep,
        group_key("lang").alias("lang_key"),
        group_key("source").alias("source_key"),
        measures(whole_text()).alias("measures"),
    )


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``.  Groups without limits have no document that passes the fixed rules."""
    m = F.col("measures")
    inside = F.lit(True)
    for name, value in shares(m).items():
        inside = inside & (value <= F.coalesce(F.col(f"most_{name}"), F.lit(float("inf"))))
    return (
        measured.join(limits, ["lang_key", "source_key"], "left")
        .withColumn("base_failed", base_failed(m))
        .withColumn("kept", ~F.col("base_failed") & inside)
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Documents are measured once and written with their measures.  Limits come from a table of a few numbers per language
    and source, written first so that the planner knows its size; texts are only shuffled where that table is too large to
    broadcast.  NULL texts count as empty and NULL languages or sources as groups of their own.
    """
    measured = stored(measure(docs, F.struct("*").alias("doc")), "quality-measures")
    limits = stored(adaptive_limits(measured), "quality-limits")
    return judge(measured, limits).where("kept").select("doc.*")


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = stored(measure(read_documents(spark, folder), "doc_id"), "quality-measures")
    limits = stored(adaptive_limits(measured), "quality-limits")
    return judge(measured, limits).select(
        "doc_id",
        *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed",
        "kept",
    )
