"""Removing lines that many documents share.

Two Bloom filters are filled in one pass over the corpus: one with the hashes of lines seen once, one with those seen
again.  Only lines that the second filter knows can repeat, and only these are shuffled, to count their documents
exactly and to find the first one.  A filter has a fixed largest size; a corpus beyond it makes more lines suspect,
which costs time but changes no result.

Lines are compared by a key: without white space at both ends, and with A-Z in lower case.  Keys are told apart by
128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_documents, row_key, stored, whole_text
from tillroll.session import ship_library

FEWEST_DOCUMENTS = 10
#: Filter bits per line, and the bounds of a filter's size in bits (128 KB to 256 MB).
BITS_PER_LINE = 8
FEWEST_BITS, MOST_BITS = 1 << 20, 1 << 31
#: Bytes of a filter that are merged at a time.
SEGMENT = 1 << 17


def line_digests(text: str) -> list[bytes | None]:
    """A hash of each line's key; None for lines whose key is empty."""
    keys = (line.strip(b" \t\n\x0b\x0c\r").lower() for line in text.encode().split(b"\n"))
    return [xxhash.xxh3_128_digest(k) if k else None for k in keys]


def as_hashes(digests: set[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8")[::2]


class Filter:
    """A Bloom filter with two bits per 64-bit hash."""

    def __init__(self, bits: int, data: bytes | None = None):
        self.mask = np.uint64(bits - 1)
        self.data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(bits // 8, np.uint8)

    def places(self, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        at = [hashes & self.mask, (hashes >> np.uint64(32)) & self.mask]
        return [((a >> np.uint64(3)).astype(np.int64), np.left_shift(1, a & np.uint64(7)).astype(np.uint8)) for a in at]

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self.places(hashes):
            np.bitwise_or.at(self.data, byte, bit)

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        (a, x), (b, y) = self.places(hashes)
        return (self.data[a] & x != 0) & (self.data[b] & y != 0)


def hash_lines(texts: list[str]) -> Iterator[np.ndarray]:
    """Hashes of the lines of each text, each once."""
    return (as_hashes(set(line_digests(t)) - {None}) for t in texts)


def repeated_filter(docs: DataFrame, hashes_of: Callable, expected: int) -> tuple[int, bytes]:
    """Size and data of a filter that knows every hash found in two or more rows of ``docs``.

    ``hashes_of`` turns a list of texts into arrays of hashes, without repeats inside a text; about ``expected`` are
    found in all.
    """
    spark = docs.sparkSession
    bits = min(MOST_BITS, max(FEWEST_BITS, 1 << (expected * BITS_PER_LINE).bit_length()))
    schema = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("again", pa.binary())])

    def rows(found: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = Filter(bits), Filter(bits)
        for batch in batches:
            own = hashes_of(batch["text"].to_pylist())
            hashes, n = np.unique(np.concatenate([np.empty(0, "<u8"), *own]), return_counts=True)
            again.add(hashes[(n > 1) | once.knows(hashes)])
            once.add(hashes)
        for i in range(0, bits // 8, SEGMENT):
            if once.data[i : i + SEGMENT].any():
                yield rows([(i // SEGMENT, once.data[i : i + SEGMENT].tobytes(), again.data[i : i + SEGMENT].tobytes())])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a segment follow each other: what two parts have both seen once has been seen again."""
        at, once, again = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                o, a = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["again"], np.uint8)
                if row["segment"] == at:
                    once, again = once | o, again | a | (once & o)
                else:
                    if at is not None:
                        yield rows([(at, b"", again.tobytes())])
                    at, once, again = row["segment"], o, a
        if at is not None:
            yield rows([(at, b"", again.tobytes())])

    kind = "segment int, once binary, again binary"
    # As many parts as the cluster works on at once, since each makes two filters.
    parts = docs.select("text").coalesce(spark.sparkContext.defaultParallelism).mapInArrow(fill, kind)
    merged = parts.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, kind)
    data = bytearray(bits // 8)
    for row in merged.select("segment", "again").toLocalIterator():
        data[row["segment"] * SEGMENT : (row["segment"] + 1) * SEGMENT] = row["again"]
    return bits, bytes(data)


def suspect_lines(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and ``digest`` of lines that may repeat, each key once for every row of ``docs``."""
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    bits, data = repeated_filter(docs, hash_lines, int(docs.agg(F.sum(breaks + 1)).first()[0] or 0))
    known = docs.sparkSession.sparkContext.broadcast(data)
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("digest", pa.binary())])

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = Filter(bits, known.value)
        for batch in batches:
            own = [sorted(set(line_digests(t)) - {None}) for t in batch["text"].to_pylist()]
            digests = np.array([d for ds in own for d in ds], object)
            at = np.repeat(np.arange(len(own)), [len(ds) for ds in own])
            keep = again.knows(as_hashes(digests)) if len(digests) else np.zeros(0, bool)
            taken = pa.array(at[keep])
            columns = [batch["row"].take(taken), batch["doc_id"].take(taken), pa.array(digests[keep], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.select("row", "doc_id", "text").mapInArrow(suspects, "row bigint, doc_id bigint, digest binary")


def drop_shared_lines(docs: DataFrame, documents: int = FEWEST_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with the text ``kept``, ``n_lines`` and ``n_dropped``.

    Lines whose key is found in at least ``documents`` rows are dropped everywhere or, with ``keep_first``, everywhere
    but at their first place in the document with the smallest ``doc_id`` (NULL last).  Lines without a key stay.
    NULL texts read as one empty line.  Rows equal in id and text each count as documents and are treated alike.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text")
    ).withColumn("row", row_key())
    suspects = stored(suspect_lines(rows.drop("doc")), "line-suspects")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    shared = suspects.groupBy("digest").agg(F.count("*").alias("n"), first.alias("first")).where(F.col("n") >= documents)
    shared = stored(shared.select("digest", F.col("first.row").alias("first")), "lines-shared")
    drops = (
        suspects.join(shared, "digest")
        .withColumn("stays", (F.col("row") == F.col("first")) & F.lit(keep_first))
        .groupBy("row")
        .agg(
            F.collect_set(F.when(~F.col("stays"), F.col("digest"))).alias("drop"),
            F.collect_set(F.when(F.col("stays"), F.col("digest"))).alias("once"),
        )
    )

    @F.pandas_udf("kept string, n_lines bigint, n_dropped bigint")
    def drop_lines(texts: pd.Series, drop: pd.Series, once: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone, single in zip(texts, drop, once):
            lines = text.split("\n")
            if gone is None:
                out.append((text, len(lines), 0))
                continue
            gone, single, kept = set(gone), set(single), []
            for line, digest in zip(lines, line_digests(text)):
                if digest in single:
                    single.discard(digest)
                    gone.add(digest)
                elif digest in gone:
                    continue
                kept.append(line)
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["kept", "n_lines", "n_dropped"])

    return rows.join(drops, "row", "left").select("doc", drop_lines("text", "drop", "once").alias("l")).select("doc", "l.*")


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a digest."""
    return drop_shared_lines(read_documents(spark, folder).select("doc_id", "text")).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
