"""Token ids in files of compressed byte planes.

Ids are written in ascending document order and cut into chunks of fixed size.  A chunk's ids, four bytes each, are
transposed into four planes: all lowest bytes, all second bytes and so on.  Equal kinds of bytes lie together that
way, and each plane is compressed on its own with zstandard; the upper planes, nearly all zero, take no room.

A file is a Parquet table with one row per chunk.  Its index columns say where the chunk lies in its shard and which
documents start in it, so a reader can go to any document.  Shards follow each other in document order.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_pairs import vocabulary
from tillroll.llm.corpus import read_documents, whole_text
from tillroll.session import new_run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
CHUNK_IDS = 1 << 16
#: Words whose ids are remembered; as many older ones are kept until that number is reached again.
MOST_WORDS = 400_000
CHUNKS = (
    "shard int, chunk int, first_id bigint, n_ids int, planes array<binary>, doc_ids array<bigint>, "
    "doc_starts array<bigint>, doc_lengths array<bigint>"
)


#: Marks that are split off a word's end, so that the word is looked up as it stands elsewhere.  The tokenizer treats
#: the apostrophe in its own way, and the rest are part of its special tokens.
END_MARKS = "".join(set(string.punctuation) - set("'<|>"))
#: Byte-level vocabularies write a byte that has no visible character as one from U+0100 on, in order.
HIDDEN_BYTES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class WordIds(dict):
    """Packed ids per word.  This tokenizer drops white space and never joins words, so texts are looked up by word.

    It also parts letters from marks, and a word of Latin letters goes into the merges in lower case as it is.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.look_up(word)
        if len(self) >= MOST_WORDS:
            # Words that are not asked for again before the memory is full once more are forgotten.
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def look_up(self, word: str) -> bytes:
        lower, body = word.lower(), word.rstrip(END_MARKS)
        if lower.isalpha() and max(lower) < "\u0250":
            visible = lower.encode().decode("latin-1").translate(HIDDEN_BYTES)
            found = [t.id for t in self.model.tokenize(visible)]
        elif len(body) < len(word) and body[-1:] < "\u0250" and body[-1:].lower().isalnum():
            return self[body] + self[word[len(body) :]]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", found).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(definition: bytes) -> WordIds:
    return WordIds(definition.decode())


def to_planes(ids: np.ndarray) -> list[bytes]:
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    split = [np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(split, 1)).view("<u4").ravel()


def write_token_ids(docs: DataFrame, path: str, tokenizer_dir: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``text`` of each row, add ``end_id`` and write the ids to a new folder ``path`` in ``doc_id`` order.

    NULL ids come first; equal ids are ordered by a hash of their text.  NULL and empty texts have the end id only.
    """
    spark = docs.sparkSession
    definition = vocabulary(spark, tokenizer_dir, TOKENIZER_FILE)
    schema = pa.schema(
        [("shard", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int32())]
        + [("planes", pa.list_(pa.binary()))]
        + [(c, pa.list_(pa.int64())) for c in ("doc_ids", "doc_starts", "doc_lengths")]
    )
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard = word_ids(definition.value), TaskContext.get().partitionId()
        buffer, inside, written, chunk = bytearray(), [], 0, 0

        def cut(n: int) -> pa.RecordBatch:
            """The next ``n`` buffered ids as a chunk, with the documents that start among them."""
            nonlocal written, chunk, inside
            ids = np.frombuffer(bytes(buffer[: 4 * n]), "<u4")
            del buffer[: 4 * n]
            here = [d for d in inside if d[1] < written + n]
            inside = inside[len(here) :]
            row = [shard, chunk, written, n, to_planes(ids), *([d[i] for d in here] for i in range(3))]
            written, chunk = written + n, chunk + 1
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = words.encode(text) + end
                inside.append((doc_id, written + len(buffer) // 4, len(ids) // 4))
                buffer += ids
                while len(buffer) >= 4 * CHUNK_IDS:
                    yield cut(CHUNK_IDS)
        if buffer:
            yield cut(len(buffer) // 4)

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text"))
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(chunks, CHUNKS)
        .write.option("compression", "none")
        .parquet(path)
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and packed ``ids`` of each document in the files below ``path``."""
    files = spark.read.schema(CHUNKS).parquet(path)
    schema = pa.schema([("shard", pa.int32()), *((c, pa.int64()) for c in ("doc_id", "at", "n_tokens")), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunks arrive in order; what a document has beyond its chunk is completed by the next ones."""
        shard, first, held, open_docs = None, 0, bytearray(), []
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, first, held, open_docs = row["shard"], 0, bytearray(), []
                held += from_planes(row["planes"]).tobytes()
                open_docs += zip(row["doc_ids"], row["doc_starts"], row["doc_lengths"])
                reach, n = first + len(held) // 4, 0
                for doc_id, start, length in open_docs:
                    if start + length > reach:
                        break
                    ids = bytes(held[4 * (start - first) : 4 * (start - first + length)])
                    done.append((shard, doc_id, start, length, ids))
                    n += 1
                open_docs = open_docs[n:]
                keep = open_docs[0][1] if open_docs else reach
                del held[: 4 * (keep - first)]
                first = keep
            columns = zip(*done) if done else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, of which there are as many as the writer had partitions.
    bases = files.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base")
    )
    return (
        files.repartition("shard")
        .sortWithinPartitions("shard", "chunk")
        .mapInArrow(documents, "shard int, doc_id bigint, at bigint, n_tokens bigint, ids binary")
        .join(F.broadcast(bases), "shard")
        .select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids")
    )


def export_token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids in plane files, and list from these files where each document lies."""
    path = new_run_dir(spark, "token-ids")
    write_token_ids(read_documents(spark, folder), path, tokenizer_dir)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
