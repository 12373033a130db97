"""Documents made up for these tests: invented words, with copies, edits and odd rows."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, shard string"
"""``size`` and ``shard`` are extra columns whose names operators use too."""


def invented_words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


def make_rows():
    rng = random.Random(5)
    rows, texts = [], []
    passage = " ".join(invented_words(rng, 60))
    for i in range(60):
        words = invented_words(rng, rng.randint(1, 160))
        if i % 3 == 0:
            words += [passage]
        texts.append(" ".join(words))
    for i in range(40):
        words = texts[i % 12].split(" ")
        for _ in range(i % 7):
            words[rng.randrange(len(words))] = "zz"
        texts.append((" " if i % 2 else "\n").join(words))
    texts += ["", None, " \t\n", "x", "Short TEXT here", "short text HERE", "123 456", "ab" * 400, None, "é ü 漢字 🙂"]
    texts += [texts[0]] * 30 + ["ab " * 3000]
    for i, text in enumerate(texts):
        rows.append((i * 3, text, ("xx", "yy", None)[i % 3], (None, "b", "a", "a", "a")[i % 5], i, "s"))
    return [*rows, (None, "no id", None, None, 1, None), (None, texts[1], None, "a", 1, None), rows[7], rows[7]]


@pytest.fixture(scope="session")
def rows():
    return make_rows()


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
