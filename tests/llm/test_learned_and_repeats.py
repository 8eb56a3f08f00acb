"""Repeated passages against brute force, secret rules against plain patterns, and held-out accuracy of the models."""

import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import quality_model, repeats, secret_scan


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def without_repeats(docs: dict[int, bytes]) -> dict[int, tuple]:
    first, out = {}, {}
    for i in sorted(docs):
        for a in range(len(docs[i]) - 49):
            first.setdefault(docs[i][a : a + 50], i)
    for i, data in docs.items():
        gone = bytearray(len(data))
        for a in range(len(data) - 49):
            if first[data[a : a + 50]] < i:
                gone[a : a + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("portion", [1 << 20, 300])
def test_repeated_passages_go(spark, corpus, corpus_dir, monkeypatch, portion):
    monkeypatch.setattr(repeats, "PORTION", portion)
    found = rows(repeats.deduplicate_passages(spark, corpus_dir))
    want = without_repeats({r[0]: (r[1] or "").encode() for r in corpus})
    assert {i: tuple(r)[1:] for i, r in found.items()} == want


def test_passages_at_every_offset(spark):
    rnd = random.Random(8)
    letters = "abcdefgh "
    text = "".join(rnd.choices(letters, k=400))
    docs = {0: text}
    for i in range(1, 60):
        a, n = rnd.randint(0, 300), rnd.choice([48, 49, 50, 51, 70])
        docs[i] = "".join(rnd.choices(letters, k=rnd.randint(0, 9))) + text[a : a + n] + "".join(rnd.choices(letters, k=5))
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r.doc.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in repeats.drop_repeats(df).collect()}
    assert found == {i: w[:3] for i, w in without_repeats({i: t.encode() for i, t in docs.items()}).items()}


# Made-up credentials: none of them was ever valid.
SECRETS = [
    ("my password = 'aaaabbbbcccc1' x", "assign:3:28"),
    ("TOKEN:short secret: abcdef123456.", "assign:12:33"),
    ("token=secret: abcdef123456", ""),  # "secret" is the value of the first match, which is too short
    ("AKIA12345678901234 AKIA123", "access:0:18"),
    ("é🙂 0123456789abcdef0", "hex:3:20"),
    ("api_key=0123456789abcdef", "assign:0:24,hex:8:24"),
    ("nothing here", ""),
]


def test_rules_find_secrets():
    for text, want in SECRETS:
        assert ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in secret_scan.rule_spans(text)) == want


def plain_findings(text):
    """Start, place of the kind in the list, and end of all that the rules find, kind by kind."""
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        found += [(m.start(), 0, m.end())] * (len(m.group(2)) >= 12)
    for kind, pattern, shortest in ((1, "AKIA[A-Z0-9]+", 18), (2, "[0-9a-f]+", 16)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m.group()) >= shortest]
    return sorted(found)


def test_findings_of_whole_documents(spark, corpus, tmp_path):
    """Made-up secrets in some texts; with a NULL id, repeated rows, a very long text and further columns."""
    docs = [(i, f"{text or ''} {SECRETS[i % len(SECRETS)][0]}" if i % 3 else text) for i, text, *_ in corpus]
    docs += [(None, "token=0123456789abcdefg"), docs[0], docs[0], (20_000, "ab/" * 700_000 + " AKIA" + "Z" * 20)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    df.selectExpr("*", "1 AS found", "2 AS spans", "3 AS kind").write.parquet(f"{tmp_path}/documents.parquet")
    found = secret_scan.scan_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(docs)
    texts = dict(docs)
    for r in found:
        want = plain_findings(texts[r.doc_id] or "")
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == kind for _, k, _ in want) for kind in range(3)]
        listed = [f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in want]
        assert r.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("learned")] == listed


def test_texts_are_read_in_portions(monkeypatch):
    text = " ".join(f"example.com/{i * 7919}/{'x' * (i % 90)}" for i in range(300)) + " token=0123456789abcdef"  # made up
    net = secret_scan.CharacterNet()
    whole = secret_scan.examples(text), secret_scan.learned_spans(text, [], net, 0.5)
    monkeypatch.setattr(secret_scan, "PORTION", 128)
    parts = secret_scan.examples(text), secret_scan.learned_spans(text, [], net, 0.5)
    assert np.array_equal(whole[0], parts[0]) and whole[1] == parts[1] and len(whole[0]) > 300


class Finder:
    """Stands in for the network: sure of windows that hold ``part``."""

    def __init__(self, part):
        self.part = part

    def score(self, codes):
        return np.array([self.part in bytes(c) for c in codes], float)


def learned(text, part):
    found = secret_scan.learned_spans(text, secret_scan.rule_spans(text), Finder(part), 0.5)
    return [text[a:b] for a, _, b in found]


def test_long_candidates_are_read_to_their_end_and_beyond():
    for n in range(1, 90):
        address = "example.com/" + "a1/" * n + "Zq9"  # a made-up key at the end
        assert learned(f"see {address} for more", b"Zq9") == [address]
        assert learned(f"see {address} was the key", b" was the key") == [address]


def test_candidates_found_in_part_are_read():
    key = "QzRt0123456789abcdefXwKv"  # made up, with a hexadecimal run inside
    assert learned(f"use {key} here", b"XwKv") == [key]
    assert learned("use 0123456789abcdef here", b"0123") == []
    assert learned('use "0123456789abcdef", (password: "QzRtXwKv-0123") here', b"0123") == []


@pytest.mark.parametrize("key", ["horse!2@battery#7$", "kQzRtWvXbNmLpGhJ", "ключ-é🙂-Zq9-пароль"])
def test_any_long_token_is_read(key):
    """Made-up passwords with other characters or without a digit."""
    part = key.encode("ascii", "replace")[5:9]
    assert learned(f"it is\t{key}\nfrom now on", part) == [key]
    assert learned(key, part) == [key]


def made_up_tokens(rnd, n):
    """Texts with made-up keys and with harmless numbers and addresses."""
    for i in range(n):
        hexa = "".join(rnd.choices("0123456789abcdef", k=rnd.choice([18, 40])))
        host = f"mail{rnd.randint(1, 99)}.example.com on 10.{rnd.randint(100, 255)}.{rnd.randint(100, 255)}.7"
        yield i, f"the key token={hexa} is secret" if i % 2 else f"write to {host} now"


def test_network_finds_keys_that_the_rules_miss(spark):
    docs = spark.createDataFrame(list(made_up_tokens(random.Random(4), 600)), "doc_id long, text string")
    net, threshold = secret_scan.train(docs)
    rnd = random.Random(9)
    missed = ["sent 0A" + "".join(rnd.choices("0123456789abcdef", k=14)) + "Z as agreed" for _ in range(50)]
    harmless = [t for i, t in made_up_tokens(rnd, 100) if i % 2 == 0]
    found = spark.createDataFrame([(t,) for t in missed + harmless], "text string").select(
        "text", secret_scan.find_secrets("text", net, threshold).alias("s")
    )
    kinds = {r.text: {s.kind for s in r.s} for r in found.collect()}
    assert sum("learned" in kinds[t] for t in missed) >= 25
    assert not any(kinds[t] for t in harmless)


def every_example(docs):
    """Harmless examples and findings, sorted by their hashes."""
    found = np.sort(secret_scan.from_rows(secret_scan.all_examples(docs).toPandas()), order="hash")
    return [found[found["hash"] % 2 == kind] for kind in (0, 1)]


def test_the_network_is_trained_on_every_window(spark, monkeypatch):
    """Made-up keys in some texts; each group of windows reports the hashes that it was given."""
    texts = [f"the key token={i * 7919:040x} is secret" if i % 40 == 0 else f"see example.com/{i}/{i * 7919}" for i in range(12_000)]
    docs = spark.createDataFrame([(t,) for t in texts * 2], "text string").repartition(4)
    want = np.unique(np.concatenate([secret_scan.examples(t)["hash"] for t in texts]))
    read, fit_groups = [], secret_scan.fit_groups

    def watched(rows, net, readings):
        read.extend(r.hash for r in rows.select("hash").collect())
        return fit_groups(rows, net, 1)

    monkeypatch.setattr(secret_scan, "GROUP", 2_000)
    monkeypatch.setattr(secret_scan, "fit_groups", watched)
    assert secret_scan.train(docs)[1] < 1
    held_back = set(want.tolist()) - set(read)
    assert set(read) <= set(want.tolist()) and 0.15 < len(held_back) / len(want) < 0.25


def test_rare_findings_of_a_large_table_are_all_learned_from(spark):
    """One made-up key in 20,000 documents, each long enough for two windows."""
    key = F.concat(F.lit("the key token="), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 40), F.lit(" is secret"))
    harmless = F.concat(F.lit("write to mail"), F.col("id"), F.lit(".example.com now"))
    docs = spark.range(200_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 20_000 == 7, key).otherwise(harmless).alias("text")
    )
    harmless, found = every_example(docs)
    assert len(found) == 20 and len(np.unique(found["token"])) == 10 and len(harmless) == 200_000 - 10
    assert secret_scan.train(docs)[1] < 1


def test_documents_without_ids_do_not_crowd_the_sample(spark):
    """Half of the texts hold a made-up key."""
    key = F.concat(F.lit("the key token="), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 40))
    texts = spark.range(14_000).select("id", F.when(F.col("id") % 2 == 0, key).otherwise(F.concat(F.lit("see mail.example.com/"), "id")).alias("text"))
    without = every_example(texts.select(F.lit(None).cast("long").alias("doc_id"), "text"))
    assert [len(x) for x in without] == [7_000, 14_000]
    given = every_example(texts.select(F.col("id").alias("doc_id"), "text").repartition(3))
    assert all(np.array_equal(a, b) for a, b in zip(without, given))


def test_quality_is_learned_from_whole_documents(spark, tmp_path):
    rnd, docs, labels = random.Random(1), [], []
    for i in range(500):
        words = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 9))) for _ in range(rnd.choice([60, 300, 600]))]
        if bad := i % 3 == 0:  # one bad stretch somewhere
            at = rnd.randrange(len(words))
            words[at:at] = [f"{w}###" for w in words[:80]]
        docs.append((i, " ".join(words)))
        labels.append((i, int(not bad)))
    docs += [(1000, None), (1001, ""), (None, "no id"), (7, docs[7][1])]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = rows(quality_model.score_documents(spark, str(tmp_path)))
    held = [(found[i].predicted, y) for i, y in labels if found[i].held_out]
    assert len(held) > 60 and np.mean([p == y for p, y in held]) > 0.95
    assert found[1000].score == found[1001].score and 0 <= found[1000].score <= 1
    assert len(found) == 503 and found[None].held_out is None
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items() if i is not None)


def test_letters_in_disorder_are_bad_text_without_labels_for_it():
    rnd = random.Random(2)
    known = "the rain fell on old roofs while people walked home through narrow streets and talked about their harvest".split()
    texts = [" ".join(rnd.choices(known, k=rnd.randint(100, 900))).encode() for _ in range(200)]
    bad = [t.replace(b"a", b"#") for t in texts[:40]]
    model = quality_model.fit_texts(texts[:160] + bad, [1] * 160 + [0] * 40)
    fresh = texts[160:]
    assert np.mean(model.score([t.decode() for t in fresh]) >= quality_model.GOOD_FROM) > 0.95
    shuffled = [quality_model.shuffle_letters(t, rnd).decode() for t in fresh]
    assert np.mean(model.score(shuffled) >= quality_model.GOOD_FROM) < 0.05


def test_excerpts_are_whole_passages_from_end_to_end():
    size, most = quality_model.PASSAGE_BYTES, quality_model.TRAINING_PASSAGES
    assert quality_model.excerpt("") == b"" and quality_model.excerpt("é" * 9) == ("é" * 9).encode()
    text = "".join(chr(65 + i % 26) * size for i in range(1000)) + "end"
    got = quality_model.excerpt(text)
    assert len(got) == size * (most - 1) + 3 and got.startswith(b"A" * size) and got.endswith(b"end")


def test_gradients_of_the_attention_model():
    rnd = np.random.default_rng(0)
    x, starts, y = rnd.normal(size=(9, quality_model.FEATURES)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])
    model = quality_model.AttentionModel.new(np.zeros(256 * 256, "f4"), x)

    def loss():
        p = model.forward(x, starts)["p"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, g in model.gradients(model.forward(x, starts), y).items():
        w, at = model.weights[name], tuple(rnd.integers(0, s) for s in model.weights[name].shape)
        w[at] += 1e-5
        up = loss()
        w[at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(g[at], abs=1e-6)
        w[at] += 1e-5


def test_empty_tables(spark, empty_dir, tmp_path):
    assert repeats.deduplicate_passages(spark, empty_dir).collect() == []
    assert secret_scan.scan_documents(spark, empty_dir).collect() == []
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_model.train(spark.read.parquet(f"{empty_dir}/documents.parquet"), labels) is None


def test_odd_rows(odd_rows):
    assert repeats.drop_repeats(odd_rows).select("doc.*").count() == odd_rows.count()


def test_pipeline_stages(spark, corpus, corpus_dir):
    docs, ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {r[0] for r in corpus}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus_dir)
        assert docs.columns == corpus_pipeline.COLUMNS
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids
        ids = left
    assert corpus_pipeline.run(spark, corpus_dir).count() == docs.count()
