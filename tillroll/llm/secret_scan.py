"""Finding secrets: fixed rules, and a small character network for what the rules miss.

The rules find assigned passwords and keys, access key ids and long hexadecimal strings.  Every long token without
white space is a candidate; a convolutional network reads it with the characters around it.  The network is trained on
the corpus's own findings: everything that rules have found against all candidates that none has.  Half of the windows
hide what surrounds the token, so that its shape alone can tell.  Scores are calibrated on all findings held back from
training, and candidates are reported from a score that still finds nearly all of these.

Training is spread over the cluster: the windows are dealt into groups, each group trains a copy of the network, and the
copies are averaged.  Every round has twice as many groups as the one before and starts from its average.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import SPACES, read_documents, stored, whole_text
from tillroll.session import ship_library

#: Kinds in the order in which findings with the same start are listed.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Shorter runs can be left out at once, since a run is always matched whole.
HEX = re.compile(r"[0-9a-f]{16,}")
#: Characters of the shortest candidate.
SHORTEST = 12
IN_TOKEN = ~np.isin(np.arange(128), [0, *SPACES.encode()])
LETTER_OR_DIGIT = np.array([chr(c).isalnum() for c in range(128)])
BEFORE, WINDOW = 24, 64
#: Long candidates are read in windows this far apart, until one holds so many characters behind the end.
STEP, BEHIND = 20, 16
#: Windows read at once.
PORTION = 1 << 13
#: The share of held-back findings that the network must find.
RECALL = 0.95
#: Windows that one copy of the network is trained on, and how many it reads of each kind at least: a rare kind is dealt
#: to several groups.
GROUP, OF_EACH = 20_000, 200
#: Groups that are read in all; with fewer, each is read several times.
READINGS = 30
#: A window, a hash of it whose last bit tells findings, the hash of the first window over the same token, and where in
#: the window the token starts and ends.
EXAMPLE = np.dtype([("hash", "i8"), ("token", "i8"), ("start", "u1"), ("stop", "u1"), ("codes", "u1", WINDOW)])
MIX = np.random.default_rng(2).integers(0, 2**64, WINDOW // 8, np.uint64) | np.uint64(1)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the rules find, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def encoded(text: str) -> np.ndarray:
    """Characters as codes below 128, "?" for those beyond ASCII, with zeros before and behind for windows to reach into."""
    data = text.encode("ascii", "replace").replace(b"\0", b"?")
    return np.frombuffer(bytes(BEFORE) + data + bytes(WINDOW), np.uint8)


def candidates(codes: np.ndarray, rules: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each candidate as rows, and how many of its characters rules have found."""
    edges = np.flatnonzero(np.diff(IN_TOKEN[codes])) + 1 - BEFORE
    spans = edges.reshape(-1, 2)
    spans = spans[spans[:, 1] - spans[:, 0] >= SHORTEST]
    known = np.zeros(len(codes), np.int32)
    for start, _, stop in rules:
        known[start + 1 : stop + 1] = 1
    known = known.cumsum(dtype=np.int32)
    return spans, known[spans[:, 1]] - known[spans[:, 0]]


def not_found_yet(codes: np.ndarray, spans: np.ndarray, rules: list[tuple[int, int, int]]) -> np.ndarray:
    """The spans with letters or digits that no rule has found; quotes or commas around a finding tell nothing new."""
    new = LETTER_OR_DIGIT[codes[BEFORE:]]
    for start, _, stop in rules:
        new[start:stop] = False
    new = np.r_[0, new.cumsum(dtype=np.int32)]
    return spans[new[spans[:, 1]] > new[spans[:, 0]]]


def windows(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to read the windows in and around each span, and the span of each.

    Windows overlap, and the last one of a span reaches ``BEHIND`` characters beyond its end.
    """
    more = spans[:, 1] - spans[:, 0] + BEHIND - (WINDOW - BEFORE)
    count = 1 + np.maximum(0, -(-more // STEP))
    of = np.repeat(np.arange(len(spans)), count)
    step = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    return spans[of, 0] + STEP * step, of


def read(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The codes of some windows."""
    return codes[starts[:, None] + np.arange(WINDOW)]


def in_portions(work: Callable[[np.ndarray], np.ndarray], codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number per window from ``work``, which gets few windows at a time, however long the text is."""
    return np.concatenate([work(read(codes, starts[i : i + PORTION])) for i in range(0, max(1, len(starts)), PORTION)])


def window_hashes(codes: np.ndarray) -> np.ndarray:
    mixed = (codes.view(np.uint64) * MIX).sum(1, dtype=np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX[0]
    return (mixed >> np.uint64(2)).astype(np.int64)


def examples(text: str) -> np.ndarray:
    """The different windows over harmless candidates and findings."""
    rules, text_codes = rule_spans(text), encoded(text)
    spans, known = candidates(text_codes, rules)
    # Of an assignment, the value is the secret.
    found = [(ASSIGN.match(text, a).start(2) if kind == 0 else a, b) for a, kind, b in rules]
    spans = np.concatenate([spans[known == 0], np.array(found, np.int64).reshape(-1, 2)])
    starts, of = windows(spans)
    hashes = in_portions(window_hashes, text_codes, starts) * 2 + (of >= len(spans) - len(found))
    out = np.empty(len(starts), EXAMPLE)
    out["hash"], out["token"] = hashes, hashes[np.searchsorted(of, of)]
    inside = np.clip(spans[of] - starts[:, None] + BEFORE, 0, WINDOW)
    out["start"], out["stop"] = inside.T
    for i in range(0, len(starts), PORTION):
        out["codes"][i : i + PORTION] = read(text_codes, starts[i : i + PORTION])
    return different(out)


def different(found: np.ndarray) -> np.ndarray:
    """Each window once; of equal ones, that with the smallest token."""
    found = found[np.lexsort((found["token"], found["hash"]))]
    return found[np.unique(found["hash"], return_index=True)[1]]


def hidden(found: np.ndarray) -> np.ndarray:
    """The codes of the windows without what surrounds their tokens."""
    places = np.arange(WINDOW)
    return found["codes"] * ((places >= found["start"][:, None]) & (places < found["stop"][:, None]))


def to_rows(found: np.ndarray) -> pd.DataFrame:
    columns = {c: found[c].astype("i8") for c in ("hash", "token", "start", "stop")}
    return pd.DataFrame(columns | {"codes": [c.tobytes() for c in found["codes"]]})


def from_rows(rows: pd.DataFrame) -> np.ndarray:
    out = np.empty(len(rows), EXAMPLE)
    for c in ("hash", "token", "start", "stop"):
        out[c] = rows[c]
    out["codes"] = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(-1, WINDOW)
    return out


class CharacterNet:
    """Convolution over characters, the strongest response of each filter, and a logistic output."""

    WIDTH, FILTERS = 5, 24

    def __init__(self, seed: int = 0):
        rnd = np.random.default_rng(seed)
        self.taps = rnd.normal(0, 0.1, (self.WIDTH, 128, self.FILTERS)).astype("f4")
        self.out = rnd.normal(0, 0.3, self.FILTERS).astype("f4")
        self.bias, self.scale, self.shift = 0.0, 1.0, 0.0

    def responses(self, codes: np.ndarray) -> np.ndarray:
        """Response of each filter at each place."""
        n = codes.shape[1] - self.WIDTH + 1
        each = self.taps[0][codes[:, :n]]
        for k in range(1, self.WIDTH):
            each += self.taps[k][codes[:, k : k + n]]
        return each

    def respond(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter, and where it is."""
        each = self.responses(codes)
        at = each.argmax(1)
        return np.maximum(np.take_along_axis(each, at[:, None], 1)[:, 0], 0), at

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [np.maximum(self.responses(codes[i : i + 128]).max(1), 0) @ self.out for i in range(0, len(codes), 128)]
        return np.concatenate([np.zeros(0, "f4"), *parts]) + self.bias

    def calibrated(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * logits + self.shift)))

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window holds a secret."""
        return self.calibrated(self.logits(codes))

    def fit(self, harmless: np.ndarray, found: np.ndarray, readings: int, rate: float = 0.3, seed: int = 0) -> None:
        """Descend over all examples ``readings`` times; both kinds weigh the same in every step."""
        rnd = np.random.default_rng(seed)
        steps = max(1, len(harmless) // 48, len(found) // 48)
        for _ in range(readings):
            # Each kind in random order, and from the start again until every step has 16.
            dealt = [np.array_split(np.resize(rnd.permutation(len(x)), max(len(x), 16 * steps)), steps) for x in (harmless, found)]
            for a, b in zip(*dealt):
                rows = np.concatenate([harmless[a], found[b]])
                codes = np.where(rnd.random(len(rows))[:, None] < 0.5, rows["codes"], hidden(rows))
                share = np.repeat([0.5 / len(a), 0.5 / len(b)], [len(a), len(b)])
                self.step(codes, np.arange(len(rows)) >= len(a), rate * share)

    def step(self, codes: np.ndarray, labels: np.ndarray, rates: np.ndarray) -> None:
        best, at = self.respond(codes)
        miss = (1 / (1 + np.exp(-(best @ self.out + self.bias))) - labels) * rates
        back = miss[:, None] * self.out * (best > 0)
        self.out -= best.T @ miss
        self.bias -= miss.sum()
        for k in range(self.WIDTH):
            seen = np.take_along_axis(codes, at + k, 1)
            np.subtract.at(self.taps[k], (seen, np.arange(self.FILTERS)), back)

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
        """Fit scale and shift to held-back windows, given as ``counts`` of equal ones, and return the score to report from.

        It lies below the scores of all but a few findings, halfway to the next harmless candidate.
        """
        for _ in range(500):
            miss = (self.calibrated(logits) - labels) * counts / counts.sum()
            self.scale -= 0.05 * float((miss * logits).sum())
            self.shift -= 0.05 * float(miss.sum())
        p = self.calibrated(logits)
        order = np.flatnonzero(labels)[np.argsort(p[labels])]
        below = np.cumsum(counts[order])
        enough = p[order][np.searchsorted(below, int((1 - RECALL) * (below[-1] - 1)), side="right")]
        return float(enough + p[~labels & (p < enough)].max(initial=0)) / 2


def all_examples(docs: DataFrame) -> DataFrame:
    """Every different window over harmless candidates and findings of all documents, once.

    ``kind`` is 1 for findings.  Ids and the order of documents do not matter.
    """

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, size = [], 0
            for text in batch["text"]:
                found.append(examples(text))
                size += len(found[-1])
                if size > PORTION:
                    yield to_rows(different(np.concatenate(found)))
                    found, size = [], 0
            yield to_rows(different(np.concatenate([np.empty(0, EXAMPLE), *found])))

    columns = "token bigint, start bigint, stop bigint, codes binary"
    picked = docs.select(whole_text().alias("text")).mapInPandas(pick, f"hash bigint, {columns}")
    first = F.min(F.struct("token", "start", "stop", "codes")).alias("first")
    return picked.groupBy("hash").agg(first).select("hash", "first.*", F.pmod("hash", F.lit(2)).alias("kind"))


def fit_groups(rows: DataFrame, net: CharacterNet, readings: int) -> CharacterNet:
    """The average of copies of ``net``, each trained on one ``group`` of ``rows``."""

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        own, found = copy.deepcopy(net), np.sort(from_rows(group), order="hash")
        own.fit(found[found["hash"] % 2 == 0], found[found["hash"] % 2 == 1], readings, seed=int(group["group"].iloc[0]))
        return pd.DataFrame({"weights": [np.r_[own.taps.ravel(), own.out, own.bias].astype("f8")]})

    copies = rows.groupBy("group").applyInPandas(fit, "weights array<double>")
    # One row per weight.
    mean = copies.select(F.posexplode("weights").alias("i", "w")).groupBy("i").agg(F.avg("w").alias("w")).toPandas()
    weights, out = mean.sort_values("i")["w"].to_numpy("f4"), copy.deepcopy(net)
    out.taps, out.out, out.bias = weights[: net.taps.size].reshape(net.taps.shape), weights[net.taps.size : -1], float(weights[-1])
    return out


def train(docs: DataFrame) -> tuple[CharacterNet, float]:
    """A network and its threshold, from all findings and harmless candidates of all documents.

    With fewer than two of either, the threshold is out of reach and the rules stand alone.
    """
    every, net = stored(all_examples(docs), "secret-examples"), CharacterNet()
    sizes = every.groupBy("kind").agg(F.count("*").alias("n"), F.min("token").alias("low"), F.max("token").alias("high")).collect()
    if len(sizes) < 2 or any(r.low == r.high for r in sizes):
        return net, float("inf")
    # All windows over a token are held back together, and of each kind one token at least is and one is not.
    ends = [F.col("token").isin(*[r[end] for r in sizes]) for end in ("low", "high")]
    held = ends[0] | ((F.pmod(F.shiftright("token", 1), F.lit(5)) == 0) & ~ends[1])

    groups = -(-sum(r.n for r in sizes) // GROUP)
    copies = F.create_map(*[F.lit(x) for r in sizes for x in (r.kind, min(groups, -(-groups * OF_EACH // r.n)))])
    place = F.explode(F.sequence(F.lit(1), copies[F.col("kind").cast("int")])) if groups > 1 else F.lit(1)
    dealt = every.where(~held).withColumn("group", place)
    dealt = dealt.withColumn("group", F.pmod(F.shiftright("hash", 1) + F.col("group"), F.lit(groups)))
    start = 0
    while start < groups:
        stop = 2 * start + 1
        net = fit_groups(dealt.where(F.col("group").between(start, stop - 1)), net, -(-READINGS // groups))
        start = stop

    def logits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = from_rows(batch)
            both = np.concatenate([net.logits(found["codes"]), net.logits(hidden(found))])
            yield pd.DataFrame({"kind": np.tile(found["hash"] % 2, 2), "logit": np.clip(np.rint(both * 100), -3000, 3000).astype("i8")})

    # At most one row per kind and hundredth.
    scored = every.where(held).drop("kind").mapInPandas(logits, "kind bigint, logit bigint")
    scored = scored.groupBy("kind", "logit").count().orderBy("kind", "logit").toPandas()
    return net, net.calibrate(scored["logit"].to_numpy() / 100, scored["kind"].to_numpy() == 1, scored["count"].to_numpy())


def learned_spans(text: str, rules: list[tuple[int, int, int]], net: CharacterNet, threshold: float) -> list[tuple[int, int, int]]:
    """Start, kind and end of the candidates that the network takes for secrets.

    Those that rules have found in part are read as well, since the rest may belong to the secret or hold another one.
    """
    text_codes = encoded(text)
    spans = candidates(text_codes, rules)[0]
    # Without findings of rules, every candidate is new, whatever it is made of.
    spans = not_found_yet(text_codes, spans, rules) if rules else spans
    if not len(spans) or threshold > 1:
        return []
    starts, of = windows(spans)
    best = np.zeros(len(spans))
    np.maximum.at(best, of, in_portions(net.score, text_codes, starts))
    return [(a, 3, b) for a, b in spans[best >= threshold].tolist()]


def find_secrets(text: Column, net: CharacterNet, threshold: float) -> Column:
    """All findings in each text: ``kind``, and ``start`` and ``stop`` in characters.  NULL texts have none."""

    @F.pandas_udf("array<struct<kind: string, start: int, stop: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            rules = rule_spans(text)
            found = sorted(rules + learned_spans(text, rules, net, threshold))
            out.append([(KINDS[k], a, b) for a, k, b in found])
        return pd.Series(out, dtype=object)

    return scan(whole_text(text))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What was found in every document: counts per rule, and all places as text."""
    ship_library(spark)
    docs = read_documents(spark, folder)
    found = docs.select("doc_id", find_secrets(F.col("text"), *train(docs)).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    rules = F.filter("found", lambda s: s["kind"] != "learned")
    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(rules).cast("binary"), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )
