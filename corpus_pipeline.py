"""Prepares a corpus for training: good documents, without shared lines and near copies, mixed and encoded.

Each stage takes the documents that the one before it has kept and returns them with the same columns; the last one
returns token ids.  ``run`` writes each stage's result as Parquet and reads it again, so a run holds no long lineage
and a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_pairs, line_dedup, mixing, quality_rules, simhash
from tillroll.llm.corpus import read_documents, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs.select(COLUMNS))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shared lines stay at their first place only, so that the first of many copies keeps its text."""
    kept = line_dedup.drop_shared_lines(docs.select(COLUMNS), keep_first=True)
    return kept.select(
        "doc.doc_id", F.col("kept").alias("text"), "doc.lang", "doc.source", F.length("kept").cast("bigint").alias("n_chars")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_first_copies(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents come as often as the mix takes them."""
    return mixing.repeat_rows(mixing.mix(docs.select(COLUMNS)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_pairs.encode_corpus(docs)


STAGES = [
    ("quality rules", reject_bad),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` below ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
