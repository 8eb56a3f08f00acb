"""Removing passages that an earlier document has already.

A byte goes if it lies in a stretch of ``LENGTH`` bytes that also starts in a document with a smaller id.  To find such
stretches without comparing everything, each one is known by the smallest hash of the short strings inside it: equal
stretches have equal smallest hashes, and neighbours mostly share one, so a text falls into runs of about
twenty stretches.  A filter over the whole corpus leaves out runs whose hash occurs only once.  The others are sorted by
hash and document, so that equal stretches meet in one task, earliest document first; a task keeps one entry per
different stretch of the current hash, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_documents, row_key, stored, whole_text
from tillroll.llm.line_dedup import Filter, repeated_filter
from tillroll.session import ship_library

LENGTH = 50
#: Length of the short strings, and how many of them a stretch holds.
SHORT = 16
INSIDE = LENGTH - SHORT + 1
#: Bytes worked on at once.
PORTION = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_HASHES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each place on, built from hashes of 1, 2, 4, ... bytes."""
    part, size, power = BYTE_HASHES[data], 1, BASE
    out, done = None, 0
    while True:
        if width & size:
            if out is None:
                out, done = part, size
            else:
                n = len(data) - done - size + 1
                out, done = out[:n] * power + part[done : done + n], done + size
        if 2 * size > width:
            break
        part = part[: len(part) - size] * power + part[size:]
        size, power = 2 * size, power * power
    return out ^ (out >> np.uint64(29))


def smallest_inside(data: np.ndarray) -> np.ndarray:
    """For each stretch of ``LENGTH`` bytes, the smallest hash of a short string in it."""
    low, size = rolling(data, SHORT) * BASE, 1
    while 2 * size <= INSIDE:
        low, size = np.minimum(low[: len(low) - size], low[size:]), 2 * size
    n = len(data) - LENGTH + 1
    return np.minimum(low[:n], low[INSIDE - size : INSIDE - size + n])


def portions(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined bytes of some texts, and for each part its text, its place there and its place in the joined bytes.

    Long texts are cut so that every stretch lies whole in exactly one part.
    """
    parts, total = [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text) - LENGTH + 1, PORTION):
            parts.append((i, start, text[start : start + PORTION + LENGTH - 1]))
            total += len(parts[-1][2])
            if total >= PORTION:
                yield joined(parts)
                parts, total = [], 0
    if parts:
        yield joined(parts)


def joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    text, start, data = zip(*parts)
    places = np.cumsum([0, *map(len, data)])
    return np.frombuffer(b"".join(data), np.uint8), np.array(text), np.array(start), places


def runs(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Smallest hash, part, first stretch and number of stretches of each run; none reaches over two parts."""
    low = smallest_inside(data)
    new = np.r_[True, low[1:] != low[:-1]]
    new[places[:-1]] = True
    over = places[1:-1] - LENGTH + 1  # from here to the end of a part, stretches would reach into the next one
    new[over] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(low)))
    part = np.searchsorted(places, first, "right") - 1
    whole = first + LENGTH <= places[part + 1]
    return low[first][whole], part[whole], first[whole], count[whole]


def run_hashes(texts: list[str]) -> Iterator[np.ndarray]:
    """The different smallest hashes of each text."""
    for data, text, _, places in portions([t.encode() for t in texts]):
        low, part, *_ = runs(data, places)
        order = np.lexsort((low, text[part]))
        low, part = low[order], text[part][order]
        yield low[np.r_[True, (low[1:] != low[:-1]) | (part[1:] != part[:-1])]] if len(low) else low


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row`` and ``spans`` (first byte * 2**32 + bytes) found in an earlier document, for ``docs`` (``row``, ``id``, ``text``)."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits, data = repeated_filter(docs, run_hashes, 2 * int(n_bytes) // (INSIDE + 1))
    known = docs.sparkSession.sparkContext.broadcast(data)
    schema = pa.schema([(c, pa.int64()) for c in ("low", "id", "row", "at")] + [("data", pa.binary())])

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = Filter(bits, known.value)
        for batch in batches:
            ids, rows = batch["id"].to_numpy(), batch["row"].to_numpy()
            for data, text, start, places in portions([t.encode() for t in batch["text"].to_pylist()]):
                low, part, first, count = runs(data, places)
                keep = again.knows(low)
                low, part, first, count = low[keep], part[keep], first[keep], count[keep]
                raw, of = data.tobytes(), text[part]
                strings = [raw[a:b] for a, b in zip(first.tolist(), (first + count + LENGTH - 1).tolist())]
                at = start[part] + first - places[part]
                columns = [low.view(np.int64), ids[of], rows[of], at, strings]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs arrive by hash, then by document: the first document of a stretch is the earliest one."""
        seen, owner, last = np.empty(0, np.uint64), np.empty(0, np.int64), None
        for whole in batches:
            for start in range(0, whole.num_rows, 8192):
                batch = whole.slice(start, 8192)
                strings = batch["data"].to_pylist()
                low, ids = batch["low"].to_numpy(), batch["id"].to_numpy()
                if low[0] != last:
                    seen, owner = seen[:0], owner[:0]
                lengths = np.fromiter(map(len, strings), np.int64, len(strings))
                count, places = lengths - LENGTH + 1, np.cumsum(lengths) - lengths
                run = np.repeat(np.arange(len(strings)), count)
                step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                hashes = rolling(np.frombuffer(b"".join(strings), np.uint8), LENGTH)[places[run] + step]
                every, by = np.concatenate([seen, hashes]), np.concatenate([owner, ids[run]])
                different, first, which = np.unique(every, return_index=True, return_inverse=True)
                gone = by[first][which[len(seen) :]] < ids[run]
                # Marked stretches that follow each other in a run make one span.
                begins = gone & ~(np.r_[False, gone[:-1]] & (step > 0))
                ends = gone & ~(np.r_[gone[1:], False] & np.r_[step[1:] > 0, False])
                a, b = np.flatnonzero(begins), np.flatnonzero(ends)
                at = batch["at"].to_numpy()[run[a]] + step[a]
                span = (at << 32) + (b - a + LENGTH)
                yield pa.RecordBatch.from_arrays([pa.array(batch["row"].to_numpy()[run[a]]), pa.array(span)], ["row", "span"])
                last = low[-1]
                of_last = np.concatenate([np.full(len(seen), last == low[0]), low[run] == last])[first]
                seen, owner = different[of_last], by[first][of_last]

    found = docs.mapInArrow(suspects, "low bigint, id bigint, row bigint, at bigint, data binary")
    spans = found.repartition("low").sortWithinPartitions("low", "id").mapInArrow(mark, "row bigint, span bigint")
    return spans.groupBy("row").agg(F.collect_set("span").alias("spans"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with the bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    All documents are judged as given, not by what is left of others.  NULL ids count as larger than all others, equal
    ids as one document, and NULL texts as empty.  What is kept may cut a character whose bytes were partly repeated.
    """
    ship_library(docs.sparkSession)
    last_id = F.lit(2**63 - 1)
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text")
    ).withColumn("row", row_key())
    spans = repeated_spans(rows.select("row", F.coalesce("doc_id", last_id).alias("id"), "text"))

    @F.pandas_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            data, kept, end, n = text.encode(), [], 0, 0
            for span in sorted(found) if found is not None else ():
                start, stop = span >> 32, (span >> 32) + (span & 0xFFFFFFFF)
                n += start > end or n == 0
                kept.append(data[end:start])
                end = max(end, stop)
            left = b"".join(kept) + data[end:]
            out.append((left, len(data), len(data) - len(left), n))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return rows.join(stored(spans, "repeated-spans"), "row", "left").select("doc", cut("text", "spans").alias("c")).select("doc", "c.*")


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 bytes and more that an earlier one has, as a digest."""
    return drop_repeats(read_documents(spark, folder).select("doc_id", "text")).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
