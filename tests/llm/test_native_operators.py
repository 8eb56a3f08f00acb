"""Fingerprints, mixing and quality rules against plain Python over a small corpus."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import fingerprints, mixing, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def shingles(text, n=5):
    w = WORD.findall(text)
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_of_edited_texts(spark, corpus, corpus_dir):
    docs = fingerprints.with_next(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    # An edit that puts the next text behind the first one.
    found = rows(fingerprints.compare_edited(docs.withColumn("edited", F.concat_ws(" ", "text", "next_text"))))
    order = sorted((r[0], r[1] or "") for r in corpus)[::-1]
    assert len(found) == len(order)
    for i, (doc_id, text) in enumerate(order):
        after, r = order[(i + 1) % len(order)][1], found[doc_id]
        edited = f"{text} {after}"
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own, longer = shingles(text), shingles(edited)
        assert r.near_edited == pytest.approx(jaccard(own, longer), abs=0.2)
        assert r.near_next == pytest.approx(jaccard(own, shingles(after)), abs=0.2)
        assert r.distinct_shingles == pytest.approx(len(own), rel=0.3)
        if len(own) + len(longer) <= fingerprints.SKETCH_SIZE:
            assert r.near_edited == pytest.approx(jaccard(own, longer))
            assert r.edited_within == pytest.approx(len(own & longer) / len(longer) if longer else 1.0)
    by_text = defaultdict(set)
    for doc_id, text in order:
        by_text[text].add(found[doc_id].fingerprint)
    assert all(len(f) == 1 for f in by_text.values())


def test_sketches_of_parts_merge(spark):
    texts = [("a", " ".join(str(i * k) for i in range(400))) for k in range(1, 5)] + [("b", "one"), ("b", None)]
    df = spark.createDataFrame(texts, "k string, text string").withColumn("s", fingerprints.sketch(F.coalesce("text", F.lit(""))))
    merged = rows(fingerprints.merge_groups(df, ["k"], "s"), "k")
    every = sorted({h for r in df.where("k = 'a'").collect() for h in r.s})
    assert merged["a"].s == every[: fingerprints.SKETCH_SIZE]
    assert len(merged["b"].s) == 1


def test_mix_meets_targets(spark, corpus, corpus_dir):
    found = rows(mixing.mix_documents(spark, corpus_dir))
    sizes = defaultdict(int)
    for doc_id, text, _, source, _ in corpus:
        assert found[doc_id].size == len(WORD.findall(text or ""))
        sizes[source] += found[doc_id].size
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    # Share out by weight, again and again, until no source has more than three times its size.
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = left / sum(w for s, w in weights.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else share * w for s, w in weights.items()}
        more = {s for s in sizes if s not in full and target[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    taken, largest = Counter(), Counter()
    for doc_id, _, _, source, _ in corpus:
        r = found[doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 2 * largest[source]
    assert found == rows(mixing.mix_documents(spark, corpus_dir))


def test_mix_repeats_whole_rows(odd_rows):
    mixed = mixing.mix(odd_rows)
    assert mixed.count() == odd_rows.count()
    repeated = mixing.repeat_rows(mixed)
    assert repeated.columns == odd_rows.columns
    assert repeated.count() == mixed.agg(F.sum("copies")).first()[0]


def counts(text):
    w = WORD.findall(text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    n = Counter(windows)
    repeated = {i + j for i, x in enumerate(windows) if n[x] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_and_verdict(spark, corpus, corpus_dir):
    found = rows(quality_rules.rate_documents(spark, corpus_dir))
    for doc_id, text, *_ in corpus:
        r, want = found[doc_id], counts(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)
    symbols = next(r[0] for r in corpus if (r[1] or "").startswith("######"))
    assert not found[symbols].kept
    assert sum(r.kept for r in found.values()) > 0.9 * sum(not r.base_failed for r in found.values())


def test_sketches_merge_to_the_quartiles_of_all(spark):
    bins = [(s, "x", float(b), 1) for s in "ab" for b in range(100)]
    sketch = spark.createDataFrame(bins, "lang_key string, measure string, bin double, n long")
    q = quality_rules.quartiles(sketch, []).first()
    assert (q["values"], round(q.q1, 6), round(q.q3, 6)) == (200, 0.000616, 0.003393)


def test_small_sources_are_judged_by_what_is_usual_there(spark):
    """Sources of any size keep their tables full of symbols; a single such document among prose goes."""
    prose = " ".join(f"word{i}" for i in range(80))
    sizes = {"a": 40, "b": 99, "c": 100}
    docs = [(prose, "hot")] * 2000 + [(prose + " |" * 50, "hot")]
    docs += [(prose + " |" * (40 + i % 20), s) for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(docs)], "doc_id long, text string, lang string, source string")
    kept = Counter(r.source for r in quality_rules.keep_good(df).select("source").collect())
    assert kept == {"hot": 2000, **sizes}


def test_odd_rows_keep_their_columns(odd_rows):
    good = quality_rules.keep_good(odd_rows)
    assert good.columns == odd_rows.columns and 0 < good.count() < odd_rows.count()
    assert fingerprints.with_next(odd_rows).count() == odd_rows.count()


@pytest.mark.parametrize("job", [mixing.mix_documents, quality_rules.rate_documents], ids=lambda f: f.__name__)
def test_empty_table(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_no_fingerprints_of_an_empty_table(spark, empty_dir):
    docs = fingerprints.with_next(spark.read.parquet(f"{empty_dir}/documents.parquet"))
    assert fingerprints.compare_edited(docs.withColumn("edited", F.col("text"))).collect() == []


def test_mix_is_the_same_however_rows_are_dealt(spark, corpus_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in ("3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append({r.doc_id: r.taken for r in mixing.mix_documents(spark, corpus_dir).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
