"""Byte-level BPE encoding by dynamic programming over prefixes.

Every prefix of a byte string has one valid encoding, so it is enough to store the last token of each prefix: the
tokens of the whole string follow by stepping back from its end.  A token can be the last one of a prefix exactly if
it may follow the last token of the prefix before it, which merging just these two tokens' bytes decides.  Appending
bytes keeps the table so far, and after an edit the table is rebuilt only until it agrees with the old one again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_documents, whole_text
from tillroll.session import ship_library

#: How these vocabularies split a text; no token reaches across two matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a match that the pattern may look at before it settles.
LOOK_AHEAD = 3
#: White space and the word behind it; a piece that starts in one such run ends in it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUN = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Entries after which a memo starts anew, to bound a worker's memory.
MEMO = 150_000
#: Marks prefixes whose last token is not worked out yet, and how many bytes may be left so; memos keep no longer texts.
UNKNOWN, STRETCH = -1, 100


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class Memo(dict):
    """Results of ``compute`` by argument.  When full, forgets what was not asked for since it was last full.

    Long arguments are not kept, so that the number of entries bounds the memory.
    """

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= STRETCH:
            if len(self) >= MEMO:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class PieceEncoder:
    """Encodes texts, and the pieces that the split pattern yields.

    Words with the white space before them repeat, and no piece reaches across two of them, so most of a text needs
    neither the split pattern nor the table of last tokens.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.split = regex.compile(SPLIT)
        self.runs = Memo(lambda run: b"".join(map(self.pieces.__getitem__, self.split.findall(run))))
        self.pieces = Memo(lambda piece: b"".join(i.to_bytes(4, "little") for i in self.encode(piece.encode())))
        self.pairs = Memo(lambda pair: self.follows(*pair))
        self.halves: dict[int, list[int]] = {}

    def text_ids(self, text: str) -> bytes:
        """The ids of a text as little-endian uint32."""
        return b"".join(map(self.runs.__getitem__, RUN.findall(text)))

    def text_bytes(self, ids: bytes) -> bytes:
        """The bytes that ids, packed as ``text_ids`` gives them, stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def made_of(self, token: int) -> list[int]:
        """The two tokens whose merge gives ``token``; itself if it is one byte, more if merging never gives it."""
        if token not in self.halves:
            data = self.tokens[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 1:
                ranks = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
                if (lowest := min(ranks)) >= token:
                    break
                at = ranks.index(lowest)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = [self.ranks[p] for p in parts]
        return self.halves[token]

    def follows(self, before: int | None, token: int) -> bool:
        """Whether ``token`` can come after ``before``, or first where that is None."""
        return len(self.made_of(token)) <= 2 and (before is None or self.stay_apart(before, token))

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever joins bytes of both tokens.

        Goes back through the merges that made the two, latest first.  At each step, the tokens that then met at the
        border would have been joined if that merge came before the ones that took them up on their own side.
        """
        left_until = right_until = float("inf")
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            # Of equal merges, the one further left comes first.
            if joined is not None and joined < left_until and joined <= right_until:
                return False
            if len(self.tokens[left]) > 1 and (left > right or len(self.tokens[right]) == 1):
                left_until, left = left, self.made_of(left)[-1]
            elif len(self.tokens[right]) > 1:
                right_until, right = right, self.made_of(right)[0]
            else:
                return True

    def last_token(self, data: bytes, end: int, last: list[int | None]) -> int:
        """The last token of the prefix up to ``end``; fills in those earlier entries of ``last`` that it needs."""
        for start in range(end - self.longest if end > self.longest else 0, end):
            token = self.ranks.get(data[start:end])
            if token is not None:
                if last[start] == UNKNOWN:
                    last[start] = self.last_token(data, start, last)
                if self.pairs[last[start], token]:
                    return token
        raise ValueError("the vocabulary lacks a single byte")

    def extend(self, data: bytes, last: list[int | None] | None = None) -> list[int | None]:
        """The last token of each prefix of ``data``; ``last``, a table of its first bytes, is carried on."""
        last = list(last or [None])
        for end in range(len(last), len(data) + 1):
            last.append(self.last_token(data, end, last))
        return last

    def edit(self, data: bytes, last: list[int | None], start: int, stop: int, new: bytes) -> list[int | None]:
        """The table after ``data[start:stop]`` is replaced by ``new``, reusing what the edit leaves valid."""
        changed, shift = data[:start] + new + data[stop:], len(new) - (stop - start)
        out, same = last[: start + 1], 0
        for end in range(start + 1, len(changed) + 1):
            out.append(self.last_token(changed, end, out))
            # Later entries depend on the bytes and entries of one longest token; once all agree, so does the rest.
            same = same + 1 if end >= start + len(new) and out[end] == last[end - shift] else 0
            if same > self.longest:
                return out + last[end - shift + 1 :]
        return out

    def walk(self, last: list[int | None]) -> list[int]:
        """The tokens that a table of last tokens stands for."""
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        # A piece that is a token stays whole, even if merging would not arrive at it.
        if piece in self.ranks:
            return [self.ranks[piece]]
        # Most prefixes of the last stretch, in most pieces the only one, are never asked for.
        last = self.extend(piece[:-STRETCH])
        last += [UNKNOWN] * (len(piece) + 1 - len(last))
        last[-1] = self.last_token(piece, len(piece), last)
        return self.walk(last)


def split_again(pieces: list[str], start: int, stop: int, new: str) -> list[str]:
    """The pieces of a text after characters ``start`` to ``stop`` are replaced by ``new``.

    Pieces well before the edit stay, and so do those behind it from the first common boundary on.
    """
    ends = np.cumsum([0, *map(len, pieces)])
    first = max(0, int(np.searchsorted(ends, start - LOOK_AHEAD, "right")) - 1)
    base, shift = int(ends[first]), len(new) - (stop - start)
    tail = "".join(pieces[first:])
    changed = tail[: start - base] + new + tail[stop - base :]
    out, old = pieces[:first], {int(e) + shift: i for i, e in enumerate(ends) if e >= stop}
    for match in regex.compile(SPLIT).finditer(changed):
        if (i := old.get(base + match.start())) is not None and base + match.start() >= start + len(new):
            return out + pieces[i:]
        out.append(match[0])
    return out


@lru_cache(maxsize=2)
def piece_encoder(ranks: bytes) -> PieceEncoder:
    """One encoder per worker process and vocabulary, so that its memo serves all tasks there."""
    return PieceEncoder(read_ranks(ranks))


def vocabulary(spark: SparkSession, folder: str | None, name: str):
    """A vocabulary file, a few MB, sent to the workers; ``folder`` defaults to the variable TOKENIZER_DIR."""
    ship_library(spark)
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, ranks) -> Column:
    """Token ids of each text as packed little-endian uint32; ``ranks`` is a broadcast rank file.

    NULL and empty texts have no ids.
    """

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = piece_encoder(ranks.value)
        for batch in texts:
            yield batch.map(encoder.text_ids)

    return ids(whole_text(text))


def decode(ids: Column, ranks) -> Column:
    """The bytes that packed ids stand for; NULL reads as no ids."""

    @F.pandas_udf("binary")
    def data(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = piece_encoder(ranks.value)
        for batch in packed:
            yield batch.map(encoder.text_bytes)

    return data(F.coalesce(ids, F.lit(b"")))


def round_trip(text: Column, ranks) -> Column:
    """``ids`` of each text and the bytes ``decoded`` from them, by one Python worker where two columns would take two."""

    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(ranks.value)
        for batch in texts:
            ids = batch.map(encoder.text_ids)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(encoder.text_bytes)})

    return both(whole_text(text))


def encode_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``source`` of each row of ``docs`` with its token ids, packed, and their number."""
    ranks = vocabulary(docs.sparkSession, tokenizer_dir, RANKS_FILE)
    ids = docs.select("doc_id", "source", encode(F.col("text"), ranks).alias("ids"))
    return ids.withColumn("n_tokens", (F.length("ids") / 4).cast("bigint"))


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    ranks = vocabulary(spark, tokenizer_dir, RANKS_FILE)
    coded = read_documents(spark, folder).select("doc_id", round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
