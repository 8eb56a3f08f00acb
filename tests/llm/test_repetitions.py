"""Runs of repeated words against a search over all periods."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.repetitions import SHORTEST, collapse_loops, collapse_texts


def collapse_plainly(words, shortest=SHORTEST):
    """Runs (start, length, smallest period) and the collapsed text, by trying every period."""
    found, n = {}, len(words)
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j - i >= p and j - i + p >= shortest:
                found.setdefault((i, j + p), p)
            i = j + 1
    runs = sorted((a, e - a, p) for (a, e), p in found.items())
    gone = {i for a, length, p in runs for i in range(a + p, a + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def as_rows(runs):
    return [(r["start"], r["length"], r["period"]) for r in runs]


def made_up_text(rnd: random.Random) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"[: rnd.choice([1, 2, 3, 26])]
    words = rnd.choices(letters, k=rnd.choice([0, 1, 11, 12, 13, 40, 200]))
    if words and rnd.random() < 0.5:
        a = rnd.randrange(len(words))
        p = 1 + rnd.randrange(1 + (len(words) - a) // 2)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return " ".join(words)


def test_runs_of_many_texts():
    rnd = random.Random(3)
    texts = [made_up_text(rnd) for _ in range(600)]
    for text, (n, runs, collapsed) in zip(texts, collapse_texts(texts), strict=True):
        assert n == len(text.split())
        assert (as_rows(runs), collapsed) == collapse_plainly(text.split())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(2, 14))
def test_runs_of_two_words(words, shortest):
    ((_, runs, collapsed),) = collapse_texts([" ".join(words)], shortest)
    assert (as_rows(runs), collapsed) == collapse_plainly(words, shortest)


@pytest.mark.parametrize("loop, n", [(["x"], 100_000), (["a", "b", "a", "c"], 200_001)])
def test_very_long_loops(loop, n):
    words = (loop * n)[:n]
    ((_, runs, collapsed),) = collapse_texts([" ".join(words)])
    assert as_rows(runs) == [(0, n, len(loop))]
    assert collapsed == " ".join(loop)


def test_odd_rows(spark, odd_rows, empty_dir):
    found = collapse_loops(odd_rows).collect()
    assert len(found) == odd_rows.count()
    for r in found:
        words = [w.decode() for w in (r.doc.text or "").encode().split()]
        assert r.n_words == len(words)
        if len(words) < 2000:
            assert ([tuple(x) for x in r.runs], r.collapsed) == collapse_plainly(words)
    assert collapse_loops(spark.read.parquet(f"{empty_dir}/documents.parquet")).count() == 0
