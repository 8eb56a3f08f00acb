"""MinHash groups against all pairs of small corpora made up for these tests."""

import random

import numpy as np
import pytest

from tillroll.llm import minhash


def shingles(text, n=5):
    w = (text or "").encode().lower().split()
    return frozenset(b" ".join(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


def groups(rows):
    """Smallest id linked with each id, by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in sorted(rows)]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i, _ in sets}


def found(spark, folder):
    return {r.doc_id: r for r in minhash.group_documents(spark, folder).collect()}


def check(spark, rows, folder):
    got, expected = found(spark, folder), groups(rows)
    assert {i: r.component_id for i, r in got.items()} == expected
    for i, text in rows:
        assert got[i].n_shingles == len(shingles(text))
        assert got[i].kept == (expected[i] == i)
    return expected


def test_groups_of_a_mixed_corpus(spark, corpus, corpus_dir):
    check(spark, [(r[0], r[1]) for r in corpus], corpus_dir)


@pytest.mark.parametrize("block", [minhash.BLOCK, 7])
def test_chains_are_not_lost_where_stars_miss_them(spark, tmp_path, monkeypatch, block):
    """Each copy changes a little more, so the ends of a chain are unlike, and no document is like all others."""
    monkeypatch.setattr(minhash, "BLOCK", block)
    rnd, texts = random.Random(4), []
    for _ in range(4):
        words = [f"w{rnd.randrange(10**6)}" for _ in range(rnd.choice([40, 150]))]
        for _ in range(25):
            texts.append(" ".join(words))
            words = list(words)
            words[rnd.randrange(len(words))] = f"w{rnd.randrange(10**6)}"
    rows = list(zip(rnd.sample(range(1000), len(texts)), texts))
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    expected = check(spark, rows, str(tmp_path))
    assert 4 <= len(set(expected.values())) < len(rows)


def test_signatures_agree_as_often_as_sets_do():
    rng = np.random.default_rng(2)
    for size in (3, 60, 5000):
        pool = rng.integers(0, 2**64, 2 * size, np.uint64)
        a, b = np.unique(pool[: int(1.8 * size)]), np.unique(pool[int(0.2 * size) :])
        likeness = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        same = np.mean(minhash.signature(a) == minhash.signature(b))
        assert abs(same - likeness) < (0.5 if size == 3 else 0.15)


def test_odd_rows(spark, odd_rows, empty_dir):
    rows = minhash.group_near_copies(odd_rows).collect()
    assert len(rows) == odd_rows.count()
    assert {r.n_shingles for r in rows if r.first.row == r.row} >= {0, 1}
    assert minhash.group_documents(spark, empty_dir).count() == 0
