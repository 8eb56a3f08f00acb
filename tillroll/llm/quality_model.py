"""A quality score from attention over passages.

A document is a bag of passages and only the document is labelled.  Every passage is encoded, gated attention decides
how much each one counts, and the weighted sum of the encodings is scored.  A single bad stretch in a long text can
thus decide, and the attention weights show which one it was.

Passages are described by their characters, by how familiar each character is after the one before it, and by how much
their words repeat, never by language, source or id.  Labels rarely cover text whose letters are in disorder, so some good
documents are learned a second time, with the letters inside their words shuffled, as bad ones.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_documents, whole_text
from tillroll.session import ship_library

PASSAGE_BYTES = 512
#: Most labelled documents that a model is fitted on: those with the smallest hashes of their ids.
TRAINING_DOCUMENTS = 6_000
#: Most passages of each of them that are read for the fit, at even distances from the first to the last one.
TRAINING_PASSAGES = 12
#: One good document in this many is also learned with shuffled letters.
SHUFFLED = 4
#: How much less familiar (in log probability a character) it must be then; random letters or digits have no order to lose.
LESS_FAMILIAR = 0.25
GOOD_FROM = 0.3
FEATURES = 256 + 5


def excerpt(text: str) -> bytes:
    """At most ``TRAINING_PASSAGES`` whole passages of a text, its first and last ones included."""
    data = text.encode()
    n = -(-len(data) // PASSAGE_BYTES)
    if n <= TRAINING_PASSAGES:
        return data
    taken = np.linspace(0, n - 1, TRAINING_PASSAGES).astype(int)
    return b"".join(data[i * PASSAGE_BYTES : (i + 1) * PASSAGE_BYTES] for i in taken)


def pairs_of(data: np.ndarray) -> np.ndarray:
    """Each byte and the one after it, as one number."""
    return data[:-1].astype(np.int64) * 256 + data[1:]


def familiar_pairs(texts: list[bytes]) -> np.ndarray:
    """Log probability of each byte after each other one, as learned from ``texts``."""
    counts = np.ones(256 * 256)
    for text in texts:
        counts += np.bincount(pairs_of(np.frombuffer(text, np.uint8)), minlength=256 * 256) if len(text) > 1 else 0
    counts = counts.reshape(256, 256)
    return np.log(counts / counts.sum(1, keepdims=True)).ravel().astype("f4")


def shuffle_letters(text: bytes, rnd: random.Random) -> bytes:
    """The text with the letters inside each word in random order."""
    words = text.decode(errors="ignore").split(" ")
    return " ".join("".join(rnd.sample(w, len(w))) for w in words).encode()


def passages(data: bytes, familiar: np.ndarray) -> np.ndarray:
    """One row of features per passage; a text without characters is one passage that looks like nothing known."""
    raw, data = data, np.frombuffer(data, np.uint8)
    n = max(1, -(-len(data) // PASSAGE_BYTES))
    passage = np.arange(len(data)) // PASSAGE_BYTES
    counts = np.bincount(passage * 256 + data, minlength=256 * n).reshape(n, 256)
    size = np.maximum(counts.sum(1, keepdims=True), 1)
    out = np.zeros((n, FEATURES), "f4")
    out[:, :256] = np.sqrt(counts / size)
    out[:, 256] = familiar.min()
    if len(data) > 1:
        out[:, 256] = np.bincount(passage[:-1], familiar[pairs_of(data)], minlength=n) / size[:, 0]
    for i in range(n):
        words = raw[i * PASSAGE_BYTES : (i + 1) * PASSAGE_BYTES].split()
        if words:
            out[i, 257:] = (
                len(set(words)) / len(words),
                sum(a == b for a, b in zip(words, words[1:])) / len(words),
                np.log1p(size[i, 0] / len(words)),
                np.log1p(len(words)) / 5,
            )
    return out


@dataclass
class AttentionModel:
    """Weights of the encoder (``enc``), the two attention gates, the attention score and the output."""

    familiar: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, familiar: np.ndarray, features: np.ndarray, hidden: int = 16, gate: int = 8, seed: int = 0) -> AttentionModel:
        rnd = np.random.default_rng(seed)
        shapes = {"enc": (FEATURES + 1, hidden), "what": (hidden, gate), "open": (hidden, gate), "att": (gate,), "out": (hidden + 1,)}
        weights = {k: rnd.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
        return cls(familiar, features.mean(0), features.std(0) + 0.01, weights)

    def forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All steps from passages to document probabilities; ``starts`` has each document's first passage."""
        w, sizes = self.weights, np.diff(np.append(starts, len(features)))
        x = np.c_[np.clip((features - self.mean) / self.spread, -8, 8), np.ones(len(features))]
        h = np.tanh(x @ w["enc"])
        what, gate = np.tanh(h @ w["what"]), 1 / (1 + np.exp(-(h @ w["open"])))
        a = (what * gate) @ w["att"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        p = 1 / (1 + np.exp(-(z @ w["out"][:-1] + w["out"][-1])))
        return {"x": x, "h": h, "what": what, "gate": gate, "a": a, "z": z, "p": p, "sizes": sizes}

    def gradients(self, s: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        w, miss = self.weights, (s["p"] - labels) / len(labels)
        dz = np.repeat(miss[:, None] * w["out"][:-1], s["sizes"], 0)
        pull = (dz * (s["h"] - np.repeat(s["z"], s["sizes"], 0))).sum(1) * s["a"]
        d_what = pull[:, None] * w["att"] * s["gate"] * (1 - s["what"] ** 2)
        d_gate = pull[:, None] * w["att"] * s["what"] * s["gate"] * (1 - s["gate"])
        dh = dz * s["a"][:, None] + d_what @ w["what"].T + d_gate @ w["open"].T
        return {
            "enc": s["x"].T @ (dh * (1 - s["h"] ** 2)),
            "what": s["h"].T @ d_what,
            "open": s["h"].T @ d_gate,
            "att": (s["what"] * s["gate"]).T @ pull,
            "out": np.append(s["z"].T @ miss, miss.sum()),
        }

    def fit(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.02) -> None:
        """Gradient descent with adaptive moments over all documents."""
        m = {k: np.zeros_like(v) for k, v in self.weights.items()}
        v = {k: np.zeros_like(x) for k, x in self.weights.items()}
        for t in range(1, steps + 1):
            for k, g in self.gradients(self.forward(features, starts), labels).items():
                g = g + 1e-4 * self.weights[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                self.weights[k] -= rate * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.99**t)) + 1e-8)

    def score(self, texts: list[str]) -> np.ndarray:
        bags = [passages(t.encode(), self.familiar) for t in texts]
        return self.forward(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))["p"]


def fit_texts(texts: list[bytes], good: list[int]) -> AttentionModel:
    """A model of some texts and whether each is good (1) or not (0)."""
    rnd = random.Random(0)
    familiar = familiar_pairs([t for t, g in zip(texts, good) if g])
    some = [t for t, g in zip(texts, good) if g and len(t) > 1][::SHUFFLED]

    def familiarity(text: bytes) -> float:
        return familiar[pairs_of(np.frombuffer(text, np.uint8))].mean()

    shuffled = [s for t in some if familiarity(s := shuffle_letters(t, rnd)) < familiarity(t) - LESS_FAMILIAR]
    bags = [passages(t, familiar) for t in texts + shuffled]
    every = np.concatenate(bags)
    model = AttentionModel.new(familiar, every)
    model.fit(every, np.cumsum([0, *map(len, bags[:-1])]), np.array(good + [0] * len(shuffled), float))
    return model


def train(docs: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """Fit a model on ``labels`` (``doc_id``, ``quality``), at most ``TRAINING_DOCUMENTS`` of them; None without any.

    The driver reads an excerpt of each, at most ``TRAINING_PASSAGES`` passages, however long the documents are.
    """
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = chosen.select("doc_id", "quality").limit(TRAINING_DOCUMENTS)

    @F.pandas_udf("binary")
    def excerpts(texts: pd.Series) -> pd.Series:
        return texts.map(excerpt)

    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", whole_text().alias("text"))
    rows = sorted(rows.select("doc_id", "quality", excerpts("text").alias("x")).collect())
    return fit_texts([bytes(r.x) for r in rows], [r.quality for r in rows]) if rows else None


def quality(text: Column, model: AttentionModel | None) -> Column:
    """Probability that a text is good; 0.5 without a model.  NULL texts count as empty."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        parts = [model.score(texts.iloc[i : i + 64].tolist()) for i in range(0, len(texts), 64)]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return scores(whole_text(text))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, from a model that has not seen a fifth of the labels.

    Rows without an id are scored like all others, with NULL in ``held_out``; labels without an id are not used.
    """
    ship_library(spark)
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), train(docs, labels.where(~held_out))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
