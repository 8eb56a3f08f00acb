"""Tokens, token files, line and near-copy removal against plain Python over a small corpus."""

import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tillroll.llm import byte_pairs, components, line_dedup, simhash, token_planes

SPACES = " \t\n\x0b\x0c\r"


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE), "rb") as f:
        return byte_pairs.PieceEncoder(byte_pairs.read_ranks(f.read()))


def test_encoding_equals_the_public_library(spark, corpus, corpus_dir, encoder):
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    found = rows(byte_pairs.encode_documents(spark, corpus_dir))
    for doc_id, text, *_ in corpus:
        ids, r = known.encode_ordinary(text or ""), found[doc_id]
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == sha256((text or "").encode()).hexdigest()


def test_stored_ids_decode_to_the_texts(spark, odd_rows):
    ranks = byte_pairs.vocabulary(spark, None, byte_pairs.RANKS_FILE)
    ids = odd_rows.select("text", byte_pairs.encode(odd_rows.text, ranks).alias("ids"))
    for text, data in ids.select("text", byte_pairs.decode(ids.ids, ranks)).collect():
        assert bytes(data) == (text or "").encode()


def test_appends_and_edits_equal_encoding_anew(encoder):
    rnd = random.Random(2)
    letters = [*"abcdeé 12'\n.", "'re", "the", "ing", "  "]
    for _ in range(300):
        text = "".join(rnd.choices(letters, k=rnd.randint(0, 60)))
        data, new = text.encode(), "".join(rnd.choices(letters, k=rnd.randint(0, 5)))
        start = rnd.randint(0, len(text))
        stop = rnd.randint(start, len(text))
        last = encoder.extend(data)
        assert encoder.extend(data + new.encode(), last) == encoder.extend(data + new.encode())
        a, b = len(text[:start].encode()), len(text[:stop].encode())
        assert encoder.edit(data, last, a, b, new.encode()) == encoder.extend(data[:a] + new.encode() + data[b:])
        pieces = byte_pairs.regex.findall(byte_pairs.SPLIT, text)
        changed = text[:start] + new + text[stop:]
        assert byte_pairs.split_again(pieces, start, stop, new) == byte_pairs.regex.findall(byte_pairs.SPLIT, changed)


def test_token_files_give_every_document_back(spark, corpus, corpus_dir, monkeypatch):
    monkeypatch.setattr(token_planes, "CHUNK_IDS", 1000)  # so that documents reach across chunks
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_planes.TOKENIZER_FILE))
    found, start = rows(token_planes.export_token_ids(spark, corpus_dir)), 0
    for doc_id, text, *_ in sorted(corpus, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), crc)
        start += len(ids)


def test_word_ids_equal_the_tokenizer_on_any_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_planes.TOKENIZER_FILE)) as f:
        definition = f.read()
    tokenizer, words, rnd = Tokenizer.from_str(definition), token_planes.WordIds(definition), random.Random(3)
    odd = ["<|endoftext|>, it's 'S. don't", "ΑΣ. \u0301, İ.\u0301 \u212a. x\u0338=", "a\xa0b.\x85 ½.", ""]
    for text in odd + ["".join(rnd.choices("aZ'sT.,;! $_\n\t09é\u0301ß<|>=*½ªİΣ\u0338\u212a", k=rnd.randint(1, 30))) for _ in range(5000)]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert words.encode(text) == np.array(ids, "<u4").tobytes(), ascii(text)


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def test_shared_lines_go(spark, corpus, corpus_dir):
    documents = Counter(k for r in corpus for k in {line_key(x) for x in (r[1] or "").split("\n")} if k)
    found, dropped = rows(line_dedup.clean_documents(spark, corpus_dir)), 0
    for doc_id, text, *_ in corpus:
        lines = (text or "").split("\n")
        kept = [x for x in lines if documents[line_key(x)] < 10]
        r = found[doc_id]
        assert (r.n_lines, r.n_dropped) == (len(lines), len(lines) - len(kept))
        assert r.kept_sha256 == sha256("\n".join(kept).encode()).hexdigest()
        dropped += r.n_dropped
    assert dropped > 20


def test_first_place_of_shared_lines_stays(spark):
    texts = [(i, f"own {i}\nSame line\n same LINE ") for i in range(12)] + [(None, "same line"), (20, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = {r.doc.doc_id: r.kept for r in line_dedup.drop_shared_lines(docs, keep_first=True).collect()}
    assert found == {i: f"own {i}" for i in range(1, 12)} | {0: "own 0\nSame line", None: "", 20: ""}


def test_full_filter_changes_no_result(spark, corpus, corpus_dir, monkeypatch):
    usual = sorted(line_dedup.clean_documents(spark, corpus_dir).collect())
    monkeypatch.setattr(line_dedup, "FEWEST_BITS", 64 * 8)
    monkeypatch.setattr(line_dedup, "MOST_BITS", 64 * 8)
    assert sorted(line_dedup.clean_documents(spark, corpus_dir).collect()) == usual


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in SPACES:
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_linked(codes: dict, most=4):
    """Groups by comparing everything with everything."""
    label = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if label[b] < label[a] and (codes[a] ^ codes[b]).bit_count() <= most:
                    label[a], changed = label[b], True
    return label


def test_near_copies_are_grouped(spark, corpus, corpus_dir):
    found = rows(simhash.group_documents(spark, corpus_dir))
    codes = {r[0]: plain_simhash(r[1] or "") for r in corpus}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == codes
    groups = smallest_linked(codes)
    assert {i: r.component_id for i, r in found.items()} == groups
    assert len(set(groups.values())) < len(groups) - 20


def test_one_of_equal_rows_stays(spark):
    texts = ["one text that came many times over", "quite another one, delivered twice by mistake", "a third that is alone"]
    docs = [(None, texts[0])] * 50 + [(7, texts[1])] * 2 + [(8, texts[1]), (9, texts[2]), (None, None), (None, "")]
    kept = simhash.keep_first_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, texts[0]), (7, texts[1]), (9, texts[2])]


def test_index_finds_every_link_in_any_split(spark, monkeypatch):
    rnd = random.Random(3)
    codes = {rnd.getrandbits(64) for _ in range(150)}
    for _ in range(350):
        code = rnd.choice(sorted(codes))
        for bit in rnd.sample(range(64), rnd.randint(1, 6)):
            code ^= 1 << bit
        codes.add(code)
    codes = dict(enumerate(sorted(codes)))
    groups = smallest_linked(codes)
    signed = np.array(list(codes.values()), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([((i, 0), c) for i, c in enumerate(signed)], "node struct<id:long,row:long>, code long")
    # Groups of one code in a thousand make keys of several segments.
    for usual, largest in ((10**6, 10**6), (20, 10**6), (20, 30), (1e-3, 30)):
        monkeypatch.setattr(simhash, "USUAL_GROUP", usual)
        monkeypatch.setattr(simhash, "LARGEST_GROUP", largest)
        roots = {r.node.id: r.root.id for r in components.components(simhash.links(df)).collect()}
        assert {i: roots.get(i, i) for i in codes} == groups


@pytest.mark.parametrize("total", [10, 10**5, 10**8, 10**11])
def test_near_codes_always_share_a_key(total):
    rnd, masks = random.Random(total), simhash.shared_keys(total, 4)
    assert all(total >> m.bit_count() <= simhash.USUAL_GROUP for m in masks) and len(masks) <= 35
    for _ in range(2000):
        change = sum(1 << bit for bit in rnd.sample(range(64), rnd.randint(0, 4)))
        assert any(change & m == 0 for m in masks)


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 101), (7, 7)]
    found = defaultdict(set)
    for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect():
        found[r.root].add(r.node)
    assert found == {0: set(range(61)), 100: {100, 101, 102}}


def test_odd_rows_keep_their_columns(odd_rows):
    kept = simhash.keep_first_copies(odd_rows)
    assert kept.columns == odd_rows.columns and 0 < kept.count() < odd_rows.count()
    lines = line_dedup.drop_shared_lines(odd_rows)
    assert lines.select("doc.*").columns == odd_rows.columns and lines.count() == odd_rows.count()
    assert byte_pairs.encode_corpus(odd_rows).count() == odd_rows.count()


@pytest.mark.parametrize(
    "job",
    [
        byte_pairs.encode_documents,
        token_planes.export_token_ids,
        line_dedup.clean_documents,
        simhash.group_documents,
    ],
    ids=lambda f: f.__name__,
)
def test_empty_table(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
