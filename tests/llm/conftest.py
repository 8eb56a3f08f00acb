"""A small corpus, made up for these tests, with the odd rows that real ones hold."""

import random

import pytest

SPACES = " \t\n\x0b\x0c\r"


def made_up_texts() -> list[str | None]:
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdefghijklmnoprstuvwéßñ", k=rnd.randint(2, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        words = [rnd.choice(vocabulary).title() if rnd.random() < 0.1 else rnd.choice(vocabulary) for _ in range(n)]
        return "".join(w + rnd.choice([" "] * 9 + ["\n", ". ", "  ", "\t"]) for w in words)

    texts = [prose(rnd.choice([0, 3, 4, 5, 30, 60, 120, 400])) for _ in range(70)]
    texts += [None, None, "", "", " \n\t ", "word", "\n\n\n", "🙂 é́ ſK 中文 \x1c x", "a" * 3000, prose(9000)]
    texts += [texts[20]] * 12 + [texts[40]] * 3
    for i in range(30):  # near copies
        words = texts[-16].split(" ") if i % 2 else texts[50].split(" ")
        words[rnd.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ["###### " * 30 + prose(60), "again and again " * 40, "!!! $$$ " * 90]
    for i in range(0, 70, 3):
        texts[i] += "\n  All Rights RESERVED \n" + ("shared by few" if i < 20 else "") + "\n" + prose(20)
    return texts


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    rnd, texts = random.Random(6), made_up_texts()
    ids = rnd.sample(range(-50, 10_000), len(texts))
    sources = ["hot"] * 6 + ["a", "b", "Z", "é", None]
    return [
        (i, t, rnd.choice(["en", "de", None]), rnd.choice(sources), len(t or "")) for i, t in zip(ids, texts)
    ]


COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus, COLUMNS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="session")
def odd_rows(spark, corpus):
    """The corpus with NULL ids, repeated rows and extra columns named like those that operators add."""
    rows = [(None if k % 9 == 0 else r[0], *r[1:]) for k, r in enumerate(corpus)] + corpus[:7] + corpus[:2]
    docs = spark.createDataFrame(rows, COLUMNS)
    names = ["size", "row", "measures", "fingerprint", "kept", "first", "ids", "doc", "part", "n_words", "digest"]
    return docs.selectExpr("*", *[f"{i} AS {n}" for i, n in enumerate(names)])
