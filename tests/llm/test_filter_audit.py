"""The filter audit against filters applied one after the other, with files arriving in any order."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from tillroll.llm import filter_audit
from tillroll.llm.corpus import read_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def apply_plainly(rows, labels):
    seen, parts, out = set(), defaultdict(list), {}
    for doc_id, text, source in sorted((i, t or "", s or "") for i, t, s in rows):
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        good, toxic = labels.get(doc_id, (0, 0))
        parts[source].append(({f for f, fail in fails.items() if fail}, good == 1, toxic == 1))
    for part, docs in parts.items():
        removed = Counter()
        for order in permutations("ABCDE"):
            left, gone = docs, []
            for step, f in enumerate(order, 1):
                cut, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                removed[f] += len(cut)
                lost = [sum(d[i] for d in cut) for i in (1, 2)]
                out[part, "".join(order), step] = [
                    len(left), len(cut), sum(f in d[0] for d in gone), sum(d[0] == {f} for d in docs), *lost
                ]
                gone += cut
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                out[part, "".join(order), step].append(removed[f])
    return {k: tuple(v) for k, v in out.items()}


def label_rows(spark, corpus, folder):
    labels = {r[0]: (k % 2, int(k % 7 == 0)) for k, r in enumerate(corpus) if k % 3}
    rows = [(i, *v) for i, v in labels.items()]
    spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return labels


def test_every_order_of_filters(spark, corpus, tmp_path):
    # Later files hold smaller ids, so first documents are displaced again and again.
    labels, rows = label_rows(spark, corpus, tmp_path), sorted(corpus, reverse=True)
    for k in range(0, len(rows), 25):
        part = spark.createDataFrame(rows[k : k + 25], "doc_id bigint, text string, lang string, source string, n_chars bigint")
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    table = filter_audit.audit_documents(spark, str(tmp_path)).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in table}
    assert len(got) == len(table)
    assert got == apply_plainly([(r[0], r[1], r[3]) for r in corpus], labels)


def test_repeated_micro_batches_count_once(spark, corpus_dir, corpus, tmp_path):
    label_rows(spark, corpus, tmp_path)
    labels = spark.read.parquet(f"{tmp_path}/labels.parquet")
    filters = filter_audit.text_filters()
    marked = filter_audit.mark_documents(read_documents(spark, corpus_dir), labels, filters)
    halves = [marked.where(f"abs(first.id) % 2 = {k}") for k in (1, 0)]
    for work, batches in (("once", [0, 1]), ("again", [0, 0, 1, 1])):
        for batch in batches:
            filter_audit.count_batch(halves[batch], f"{tmp_path}/{work}", batch, 1 << len(filters))
    once, again = (
        spark.read.parquet(f"{tmp_path}/{work}/counters").groupBy("part", "failed", "good", "toxic").sum("n")
        for work in ("once", "again")
    )
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_odd_rows(spark, odd_rows, corpus, tmp_path, empty_dir):
    label_rows(spark, corpus, tmp_path)
    odd_rows.write.parquet(f"{tmp_path}/documents.parquet")
    table = filter_audit.audit_documents(spark, str(tmp_path))
    first = table.where("filter_order = 'EABCD' AND step = 1").groupBy().sum("kept", "removed").first()
    texts = odd_rows.selectExpr("coalesce(text, '')").distinct().count()
    assert tuple(first) == (texts, odd_rows.count() - texts)
    spark.read.parquet(f"{tmp_path}/labels.parquet").limit(0).write.mode("overwrite").parquet(f"{empty_dir}/labels.parquet")
    assert filter_audit.audit_documents(spark, empty_dir).count() == 0
