"""Near-duplicate documents by MinHash.

A document is the set of its word shingles.  One pass over a set gives its whole signature: hashes fall into bins by
their first bits, and each bin keeps its smallest hash.  A bin that stays empty takes the value of the first filled one
in an order of its own, the same for all documents, so that signatures of short texts agree as often as their sets do.

Signatures are cut into bands, and documents that agree in a band share a bucket.  In each bucket, only the document
with the smallest id is compared with the others: a star has as many edges as the bucket has documents, not their
square.  Links are confirmed on the full sets.  Where a star leaves a bucket in several pieces, the documents outside
its centre's piece are compared with all others of the bucket, in blocks, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components, local_roots
from tillroll.llm.corpus import read_documents, stored, whole_text
from tillroll.session import ship_library

SHINGLE_WORDS = 5
#: Least intersection of two linked sets, in percent of their union.
LIKENESS = 85
#: Bins of a signature, and bins in a band.  Of sets that are just alike enough, 1 in 26,000 pairs shares no band.
BINS, BAND = 256, 8
#: Most documents, and shingles, on either side of a block of comparisons; and distinct shingles handled at once.
BLOCK, BLOCK_SHINGLES, COLUMNS = 1 << 11, 1 << 22, 1 << 11

ODD = np.uint64(0x9E3779B97F4A7C15)
EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
#: For each bin, the order in which it looks for a filled one.
ORDER = np.random.default_rng(1).permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)


def mixed(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    state = (state ^ value) * ODD
    return state ^ (state >> np.uint64(32))


def shingle_set(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the different shingles of a text; one for a text of fewer words, none without words."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    used = min(width, len(words))
    state = np.full(len(words) - used + 1 if words else 0, used, np.uint64)
    for i in range(used):
        state = mixed(state, hashes[i : i + len(state)])
    return np.unique(state)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty set; empty bins borrow from filled ones."""
    starts = np.searchsorted(hashes, EDGES)
    filled = np.append(starts[1:], len(hashes)) > starts
    out = hashes[np.minimum(starts, len(hashes) - 1)]
    empty, full = np.flatnonzero(~filled), np.flatnonzero(filled)
    if len(empty):
        out[empty] = out[full[ORDER[np.ix_(empty, full)].argmin(1)]]
    return out


def band_hashes(signed: np.ndarray) -> np.ndarray:
    """One hash per band of a signature; bands have different hashes even where they hold equal values."""
    bands = signed.reshape(-1, BAND)
    state = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        state = mixed(state, column)
    return state


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """``id``, ``row``, ``n`` (different shingles), ``digest`` of the set and ``bands`` of ``docs`` (``id``, ``row``, ``text``)."""
    schema = pa.schema(
        [("id", pa.int64()), ("row", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))]
    )

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, bands = [], [], []
            for text in batch["text"]:
                hashes = shingle_set(text.as_py(), width)
                n.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes))
                bands.append(band_hashes(signature(hashes)).view(np.int64) if len(hashes) else [])
            columns = [batch["id"], batch["row"], *(pa.array(c, f.type) for c, f in zip((n, digests, bands), list(schema)[2:]))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.mapInArrow(sketches, "id bigint, row bigint, n bigint, digest binary, bands array<bigint>")


def alike(shared: np.ndarray, n: np.ndarray, m: np.ndarray, least: int) -> np.ndarray:
    """Whether sets of ``n`` and ``m`` shingles with ``shared`` ones in common are linked."""
    return 100 * shared >= least * (n + m - shared)


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common hashes of each set on the left with each one on the right."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Hashes of one set only have no part in any intersection.
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        total += has[: len(left)] @ has[len(left) :].T
    return total.astype(np.int64)


def confirm(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full ``sets`` (``node``, ``hashes``) are alike enough."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(a: bytes, b: bytes) -> bool:
            a, b = np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")
            if 100 * min(len(a), len(b)) < least * max(len(a), len(b)):
                return False
            both = np.sort(np.concatenate([a, b]), kind="stable")
            return bool(alike(np.count_nonzero(both[1:] == both[:-1]), len(a), len(b), least))

        return pd.Series([one(a, b) for a, b in zip(left, right)], dtype=bool)

    own, other = sets.toDF("a", "own"), sets.toDF("b", "other")
    return pairs.join(other, "b").join(own, "a").where(linked("own", "other")).select("a", "b")


def compare_rest(buckets: DataFrame, roots: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Links inside ``buckets`` (``bucket``, ``node``, ``centre``, ``n``) that their stars have not found.

    ``roots`` names the piece of every node that has links so far.  Documents outside the piece of their bucket's
    centre are compared with the whole bucket; large buckets are cut into blocks on both sides.
    """
    piece = F.coalesce("root", "node")
    placed = buckets.join(roots, "node", "left").select("bucket", "node", "n", piece.alias("piece"), (F.col("node") == F.col("centre")).alias("is_centre"))
    home = placed.where("is_centre").select("bucket", F.col("piece").alias("home"))
    placed = placed.join(home, "bucket").withColumn("outside", F.col("piece") != F.col("home"))

    def blocks(which: Column) -> Column:
        rows, shingles = F.count_if(which), F.sum(F.when(which, F.col("n")).otherwise(0))
        return F.ceil(F.greatest(rows / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")

    open_buckets = (
        placed.groupBy("bucket")
        .agg(blocks(F.col("outside")).alias("rows"), blocks(F.lit(True)).alias("columns"), F.count("*").alias("size"))
        # With two documents in a bucket, the star has compared all there is.
        .where("rows > 0 AND size > 2")
    )
    place = F.xxhash64("node", "bucket")
    dealt = placed.join(open_buckets, "bucket")
    left = dealt.where("outside").select(
        "bucket", F.pmod(place, "rows").cast("int").alias("p"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("q"),
        "node", "piece", F.lit(True).alias("asks"),
    )
    right = dealt.select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("p"),
        F.pmod(place, "columns").cast("int").alias("q"), "node", "piece", F.lit(False).alias("asks"),
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sides = [block[block["asks"]], block[~block["asks"]]]
        hashes = [[np.frombuffer(h, "<u8") for h in side["hashes"]] for side in sides]
        n, m = ([len(h) for h in side] for side in hashes)
        found = alike(shared_shingles(*hashes), np.array(n)[:, None], np.array(m), least) if n and m else np.zeros((0, 0))
        a, b = np.nonzero(found)
        # Nodes are known by their place in the block; one that is on both sides is the same node.
        nodes = pd.concat(sides)[["id", "row"]].reset_index(drop=True)
        same = nodes.groupby(["id", "row"], sort=False).ngroup().to_numpy()
        first = np.unique(same, return_index=True)[1]
        root = local_roots(len(first), same[a], same[len(n) + b])
        linked = np.flatnonzero(root != np.arange(len(root)))
        own, other = nodes.iloc[first[linked]], nodes.iloc[first[root[linked]]]
        return pd.DataFrame({"a_id": own["id"].array, "a_row": own["row"].array, "b_id": other["id"].array, "b_row": other["row"].array})

    edges = (
        left.union(right)
        .join(sets, "node")
        .select("bucket", "p", "q", "node.*", "asks", "hashes")
        .groupBy("bucket", "p", "q")
        .applyInPandas(compare, "a_id bigint, a_row bigint, b_id bigint, b_row bigint")
    )
    return edges.select(*[F.struct(F.col(f"{x}_id").alias("id"), F.col(f"{x}_row").alias("row")).alias(x) for x in "ab"])


def group_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, least: int = LIKENESS) -> DataFrame:
    """``doc_id``, ``row``, ``n_shingles`` and ``first`` (``id``, ``row``) of the group for each row of ``docs``.

    Groups hold documents that are linked, directly or over others: their sets have at least ``least`` percent of their
    union in common.  ``row`` is a hash of id and text.  The first document of a group has the smallest id, where NULL
    counts as the largest possible one.  Documents without words, NULL texts among them, have no shingles and are linked
    with nothing.  Rows equal in id and text are in one group, unless they have no words.
    """
    ship_library(docs.sparkSession)
    last_id = F.lit(2**63 - 1)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), last_id).alias("id"),
        F.xxhash64(F.col("doc_id").cast("bigint"), whole_text()).alias("row"),
        whole_text().alias("text"),
    )
    marked = stored(sketch(texts, width), "minhash")
    # Documents with equal sets are one node, named by the first of them.
    nodes = marked.where("n > 0").groupBy("digest").agg(
        F.min(F.struct("id", "row")).alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands")
    )
    nodes = stored(nodes, "minhash-nodes")
    members = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("size")).where("size > 1")
    buckets = stored(members.join(centres.drop("size"), "bucket"), "minhash-buckets")

    crowded = buckets.select("node.row").distinct()

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t, width).tobytes())

    sets = texts.join(crowded, "row", "left_semi").select(F.struct("id", "row").alias("node"), packed("text").alias("hashes"))
    sets = stored(sets.dropDuplicates(["node"]), "minhash-sets")
    stars = buckets.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    links = stored(confirm(stars, sets, least), "minhash-links")
    roots = stored(components(links), "minhash-roots")
    rest = stored(compare_rest(buckets, roots, sets, least), "minhash-rest")
    if not rest.isEmpty():
        roots = components(rest.unionByName(roots.toDF("a", "b")))
    groups = nodes.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("first"))
    return marked.join(stored(groups, "minhash-groups"), "digest", "left").select(
        F.nullif("id", last_id).alias("doc_id"), "row", F.col("n").alias("n_shingles"),
        F.coalesce("first", F.struct("id", "row")).alias("first"),
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of every document; a group is named by its smallest ``doc_id``, whose document is kept."""
    last_id = F.lit(2**63 - 1)
    return group_near_copies(read_documents(spark, folder)).select(
        "doc_id", "n_shingles", F.nullif(F.col("first.id"), last_id).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
