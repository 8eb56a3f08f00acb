"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where over half of its shingle hashes have it.  Documents whose fingerprints
differ in few bits are linked, and linked documents form a group.

Fingerprints are cut into more segments than bits may differ, so two linked ones share at least one whole segment, or
several where there are more.  Fingerprints that share such segments (or their first bits, in a small corpus) meet in one
task.  There a hierarchical index finds the links: fingerprints are sorted by their rank in Gray code, which puts similar ones side
by side; upper nodes hold the bits that all fingerprints below them share; and a search adds up differences on its way
down and leaves out whole nodes as soon as they exceed the limit.  Tasks return a tree over linked fingerprints instead
of all pairs, so a large group of near copies gives no more rows than it has fingerprints.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.corpus import read_documents, row_key, stored, whole_text
from tillroll.session import ship_library

SHINGLE_WORDS = 4
MOST_BITS = 4
#: Fingerprints that should meet in a task, and those from which on a task's share is split.
USUAL_GROUP, LARGEST_GROUP = 1 << 12, 1 << 18
#: Children of an index node, and node visits held in memory at once.
FAN, VISITS = 16, 1 << 21


def simhash(text: str, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit number; 0 for a text without words."""
    split = text.encode().lower().split()
    joined, count, n = b" ".join(split), np.zeros(64, np.int64), max(1, len(split) - width + 1)
    if not split:
        return 0
    ends = np.cumsum([len(w) + 1 for w in split])
    starts = np.concatenate([[0], ends[: n - 1]]).tolist()
    stops = (ends[-n:] - 1).tolist()
    for i in range(0, n, 1 << 16):
        part = zip(starts[i : i + (1 << 16)], stops[i : i + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in part], "<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, width)).astype("int64")

    return fingerprints(whole_text(text))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A tree over codes in Gray order; each node keeps the bits that all codes below it share."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes))
        self.codes = codes[self.order]
        all_set, none_set = self.codes, self.codes
        levels = [(np.full(len(codes), ~np.uint64(0)), self.codes)]
        while len(all_set) > FAN:
            cuts = np.arange(0, len(all_set), FAN)
            all_set, none_set = np.bitwise_and.reduceat(all_set, cuts), np.bitwise_or.reduceat(none_set, cuts)
            levels.append((all_set | ~none_set, all_set))
        # A node only keeps the shared bits that its parent lacks; differences add up along the way down.
        self.levels = [
            (mask & ~np.repeat(above, FAN)[: len(mask)], pattern)
            for (mask, pattern), (above, _) in zip(levels, levels[1:])
        ] + levels[-1:]

    def near(self, first: int, last: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of codes ``first`` to ``last`` and of later codes that differ from them in at most ``most`` bits."""
        top = len(self.levels[-1][0])
        query = np.repeat(np.arange(first, last), top)
        node, far = np.tile(np.arange(top), last - first), np.zeros(len(query), np.uint8)
        for level in range(len(self.levels) - 1, -1, -1):
            mask, pattern = self.levels[level]
            far = far + np.bitwise_count((self.codes[query] ^ pattern[node]) & mask[node])
            # Of a pair, only the earlier code looks for the later one.
            keep = (far <= most) & ((node + 1) * FAN**level > query + 1)
            query, node, far = query[keep], node[keep], far[keep]
            if level:
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                query, far = np.repeat(query, FAN), np.repeat(far, FAN)
                inside = node < len(self.levels[level - 1][0])
                query, node, far = query[inside], node[inside], far[inside]
        return query, node

    def roots(self, most: int) -> np.ndarray:
        """For each code, in the order given, the place of one code that stands for all it is linked with."""
        root, step = np.arange(len(self.codes)), max(1, VISITS // max(1, len(self.codes)))
        for first in range(0, len(root), step):
            a, b = self.near(first, min(first + step, len(root)), most)
            while (apart := root[a] != root[b]).any():
                a, b = a[apart], b[apart]
                np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
                while (root != root[root]).any():
                    root = root[root]
        out = np.empty(len(root), np.int64)
        out[self.order] = self.order[root]
        return out


def shared_keys(total: int, most: int) -> list[int]:
    """Masks over 64 bits; any two codes that differ in at most ``most`` bits agree on all bits of one of them.

    Codes are cut into blocks, and at most ``most`` blocks can hold a difference.  The others agree: with one block more
    than that, one; with further blocks, several at once.  Blocks are added until codes under a mask tell ``total`` codes
    apart into groups of the usual size, so the work grows in proportion however large the corpus is.
    """
    needed = int(total / USUAL_GROUP).bit_length()
    if not needed:
        return [0]
    n = most + 1
    while (n - most) * (64 // n) < needed and n < 64:
        n += 1
    blocks = [(1 << 64 * (i + 1) // n) - (1 << 64 * i // n) for i in range(n)]
    masks = [sum(chosen) for chosen in itertools.combinations(blocks, n - most)]
    return [highest_bits(mask, needed) for mask in masks]


def highest_bits(mask: int, n: int) -> int:
    """``mask`` with only its ``n`` highest bits, so that a small corpus isn't cut into very small groups."""
    while mask.bit_count() > n:
        mask &= mask - 1
    return mask


def links(codes: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Edges ``a``, ``b`` between the nodes of ``codes`` (``node``, distinct ``code``) that connect all linked ones."""
    masks = np.array(shared_keys(codes.count(), most), np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.struct(F.lit(i).alias("segment"), F.col("code").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(masks)])
    dealt = codes.select("node", "code", F.explode(keys).alias("s")).select("node", "code", "s.*")
    # Keys that too many fingerprints share are cut into parts, and each pair of parts meets in a task of its own.  Few
    # keys are so frequent; the table is written first, so that the planner knows its size.
    sizes = dealt.groupBy("segment", "value").agg(F.ceil(F.count("*") / LARGEST_GROUP).cast("int").alias("parts"))
    sizes = stored(sizes.where("parts > 1"), "simhash-frequent")
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least(F.col("part"), other).alias("p"), F.greatest(F.col("part"), other).alias("q")),
    )
    tasks = (
        dealt.join(sizes, ["segment", "value"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("pair", F.explode(pairs))
        .select("segment", "value", "pair.*", "node.*", "code")
    )

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        root = GrayIndex(group["code"].to_numpy().view(np.uint64)).roots(most)
        linked = np.flatnonzero(root != np.arange(len(root)))
        own, other = group.iloc[linked], group.iloc[root[linked]]
        return pd.DataFrame(
            {"a_id": own["id"].array, "a_row": own["row"].array, "b_id": other["id"].array, "b_row": other["row"].array}
        )

    edges = tasks.groupBy("segment", "value", "p", "q").applyInPandas(
        connect, "a_id bigint, a_row bigint, b_id bigint, b_row bigint"
    )
    return edges.select(
        *[F.struct(F.col(f"{x}_id").alias("id"), F.col(f"{x}_row").alias("row")).alias(x) for x in "ab"]
    )


def group_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``row``, ``fingerprint`` and ``first`` (``id``, ``row``) of the group for each row of ``docs``.

    ``row`` is a hash of id and text.  The first document of a group has the smallest id, where NULL counts as the
    largest possible one.  Texts without words have fingerprint 0 and are linked like others.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text"))
    marked = stored(
        texts.select("doc_id", row_key().alias("row"), fingerprint(F.col("text"), width).alias("fingerprint")), "simhash"
    )
    last_id = F.lit(2**63 - 1)
    node = F.min(F.struct(F.coalesce("doc_id", last_id).alias("id"), "row")).alias("node")
    codes = stored(marked.groupBy(F.col("fingerprint").alias("code")).agg(node), "simhash-codes")
    roots = components(links(codes, most))
    groups = codes.join(roots, "node", "left").select(
        F.col("code").alias("fingerprint"), F.coalesce("root", "node").alias("first")
    )
    return marked.join(stored(groups, "simhash-groups"), "fingerprint")


def keep_first_copies(docs: DataFrame, width: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """The first document of each group, with its own columns.  Of rows equal in id and text, one stays."""
    marks = group_near_copies(docs, width, most).groupBy("row").agg(
        F.max(F.col("first.row") != F.col("row")).alias("copy"), F.count("*").alias("n")
    )
    marks = stored(marks.where(F.col("copy") | (F.col("n") > 1)), "near-copies")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col("doc_id").cast("bigint"), whole_text()).alias("row"))
    # Only texts of repeated rows are shuffled.
    repeated = rows.join(marks.where(~F.col("copy")), "row", "left_semi").dropDuplicates(["row"])
    return rows.join(marks, "row", "left_anti").union(repeated).select("doc.*")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document; a group is named by its smallest ``doc_id``."""
    last_id = F.lit(2**63 - 1)
    return group_near_copies(read_documents(spark, folder)).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.nullif(F.col("first.id"), last_id).alias("component_id"),
    )
