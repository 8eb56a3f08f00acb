"""Stretches of a text that repeat themselves: loops of words, found exactly and collapsed to one round.

A run is a stretch whose words equal those ``period`` places before, at least two rounds long, and as long as it can
be.  Runs are found in an enhanced suffix array: the suffixes of each text in order, and how many words neighbours have
in common.  Suffixes that share just ``d`` words form an interval.  Where two of them lie ``d`` words apart, a square
begins, two equal halves of ``d`` words with a different word behind them.  It is enough to look from the suffixes of
an interval's smaller part, so the work grows with n log n.  Moving the square to the left while it stays one gives
the run.  Everything is done on whole arrays of many texts' words; no tree is built.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import whole_text
from tillroll.session import ship_library

#: Fewest words of a run.
SHORTEST = 12
#: Words worked on at once; a longer text is worked on alone.
PORTION = 1 << 16
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_array(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, text by text, and the number of words that each has in common with the one before it.

    ``word`` numbers the words of all texts, ``text`` says whose they are.  Suffixes are sorted by their first 1, 2, 4,
    ... words; only those that are still equal are sorted again.  The end of a text comes after every word.
    """
    n = len(word)
    key = text * (word.max() + 1) + word
    order, at = np.argsort(key), np.arange(n)
    key, rank, levels = key[order], np.full(n + 1, n), []
    while True:
        new = np.r_[True, key[1:] != key[:-1]]
        rank[order[at]] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        levels.append(rank.copy())
        at = at[~(new & np.r_[new[1:], True])]
        if not len(at):
            break
        suffix = order[at]
        key = rank[suffix] * (n + 1) + rank[suffix + (1 << len(levels) - 1)]
        by_key = np.argsort(key)
        order[at], key = suffix[by_key], key[by_key]
    # Equal ranks of a level stand for that many equal words, longest first.
    common = np.zeros(n + 1, np.int64)
    k = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    a, b = order[k - 1], order[k]
    for level in range(len(levels) - 1, -1, -1):
        step = (levels[level][a] == levels[level][b]).astype(np.int64) << level
        a, b = a + step, b + step
    common[k] = a - order[k - 1]
    return order, common


def sides(common: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many places an interval reaches to the left and right of its splits ``k``.

    An interval of depth ``common[k]`` ends where neighbours have less in common; of equally deep splits, the first one
    counts as the upper one.
    """
    zeros = np.flatnonzero(common == 0)
    widest = int(np.diff(zeros).max(initial=1))
    least = [common]
    while 1 << len(least) <= widest:
        half = 1 << len(least) - 1
        least.append(np.minimum(least[-1], np.r_[least[-1][half:], np.zeros(half, np.int64)]))
    depth, left, right = common[k], np.zeros(len(k), np.int64), np.zeros(len(k), np.int64)
    for level in range(len(least) - 1, -1, -1):
        left += (least[level][np.maximum(k - left - (1 << level), 0)] > depth).astype(np.int64) << level
        right += (least[level][np.minimum(k + right + 1, len(common) - 1)] >= depth).astype(np.int64) << level
    return left, right


def squares(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and half length of all squares that can't be moved one word to the right."""
    order, common = suffix_array(word, text)
    place = np.full(len(order) + 1, -1)
    place[order] = np.arange(len(order))
    k = np.flatnonzero(common)
    left, right = sides(common, k)
    on_left = left <= right
    # The smaller side is gone through; the other one, from ``low`` to ``high``, is where its partners must be.
    size = np.where(on_left, left, right) + 1
    first = np.where(on_left, k - left - 1, k)
    low, high = np.where(on_left, k, k - left - 1), np.where(on_left, k + right, k - 1)
    split = np.repeat(np.arange(len(k)), size)
    suffix = order[first[split] + np.arange(len(split)) - np.repeat(np.cumsum(size) - size, size)]
    depth, low, high = common[k][split], low[split], high[split]
    found = []
    for start, partner in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
        there = place[np.clip(partner, -1, len(order))]
        hit = (there >= low) & (there <= high) & (partner >= 0)
        found.append((start[hit], depth[hit]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_runs(word: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """First word, end and smallest period of every run of at least ``shortest`` words, by place in ``word``."""
    if not len(word):
        return []
    start, half = squares(word, text)
    end = start + 2 * half
    # A run of ``shortest`` words with a short period must go on to the left of its last square.
    before = np.maximum(np.minimum(end - shortest, start), 0)
    keep = (end >= shortest) & (word[before] == word[before + half]) & (text[before] == text[start])
    start, half, end = start[keep], half[keep], end[keep]
    runs, starts, last = [], [], -1
    for i in np.lexsort((half, end)).tolist():
        a, d, e = int(start[i]), int(half[i]), int(end[i])
        if e != last:
            starts, last = [], e
        # Inside a run with a shorter period, this square only takes several rounds at once.
        if any(s <= a for s in starts):
            continue
        step = 4 * d
        while True:
            b = max(a - step, 0)
            other = np.flatnonzero((word[b:a] != word[b + d : a + d]) | (text[b:a] != text[a]))
            if len(other) or b == 0:
                a = b + int(other[-1]) + 1 if len(other) else b
                break
            a, step = b, 2 * step
        starts.append(a)
        if e - a >= shortest:
            runs.append((a, e, d))
    return sorted(runs)


def collapse_texts(texts: list[str], shortest: int = SHORTEST) -> list[tuple[int, list[dict], str]]:
    """Number of words, runs and collapsed text of each text."""
    out, held, total = [], [], 0
    for text in texts:
        words = text.encode().split()
        if held and total + len(words) > PORTION:
            out += collapse_words(held, shortest)
            held, total = [], 0
        held.append(words)
        total += len(words)
    return out + (collapse_words(held, shortest) if held else [])


def collapse_words(texts: list[list[bytes]], shortest: int) -> list[tuple[int, list[dict], str]]:
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes = np.array([len(words) for words in texts])
    text, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    word = np.fromiter((numbers[w] for words in texts for w in words), np.int64, len(text))
    runs: list[list[dict]] = [[] for _ in texts]
    gone: list[list[tuple[int, int]]] = [[] for _ in texts]
    for a, e, d in find_runs(word, text, shortest):
        of = text[a]
        runs[of].append({"start": a - int(first[of]), "length": e - a, "period": d})
        gone[of].append((a - int(first[of]) + d, e - int(first[of])))
    out = []
    for words, own, cut in zip(texts, runs, gone):
        kept, end = [], 0
        for a, e in sorted(cut):
            kept += words[end:a]
            end = max(end, e)
        out.append((len(words), own, b" ".join(kept + words[end:]).decode()))
    return out


def collapsed(text: Column, shortest: int = SHORTEST) -> Column:
    """``n_words``, ``runs`` by start and period, and the text ``collapsed`` to the first round of each run."""

    @F.arrow_udf(f"n_words bigint, runs {RUNS}, collapsed string")
    def collapse(texts: pa.Array) -> pa.Array:
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        found = collapse_texts(texts.to_pylist(), shortest)
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate([pa.int64(), pa.list_(run), pa.string()])]
        return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    return collapse(whole_text(text))


def collapse_loops(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with ``n_words``, its ``runs`` and the text ``collapsed``.

    Words are what lies between white space.  Runs have at least ``shortest`` words and two rounds; they name the number
    of their first word, their length and their smallest period.  Of each run, the first round stays in ``collapsed``,
    whose words are joined by one space.  NULL and empty texts have no words and no runs.  A text's memory grows with its
    length, about 500 bytes a word, since a run may reach over all of it.
    """
    ship_library(docs.sparkSession)
    return docs.select(F.struct("*").alias("doc"), collapsed(F.col("text"), shortest).alias("c")).select("doc", "c.*")
