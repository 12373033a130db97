"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tillhouse.llm.collocations import FrequentKeys, find_collocations


def plain_collocations(rows, least, top, longest=3, inside=50):
    counts, out = defaultdict(Counter), []
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", folded):
            words = re.findall(r"[^\x20\t]+", piece)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        outer = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    outer[p[i:i + n]] = max(outer[p[i:i + n]], a)
        scored = []
        for p, a in frequent.items():
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not outer[p] or 100 * outer[p] < inside * a:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return out


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(7)
    stream = np.concatenate([np.repeat(np.arange(40), 25), rng.integers(100, 4000, 9000)]).astype(np.uint64)
    rng.shuffle(stream)
    halves = []
    for half in np.array_split(stream, 2):
        halves.append(FrequentKeys(len(stream) // 25))
        for part in np.array_split(half, 20):
            halves[-1].add(*np.unique(part, return_counts=True))
    first, second = halves
    first.add(second.keys, second.counts)
    assert len(first.keys) <= len(stream) // 25
    assert first.holds(np.arange(40, dtype=np.uint64)).all() and not first.holds(np.array([99], dtype=np.uint64)).any()


def compared(spark, rows, **limits):
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("an extra column"))
    got = [tuple(r) for r in find_collocations(docs, **limits).collect()]
    assert sorted(got) == sorted(plain_collocations(rows, limits.get("least", 10), limits.get("top", 2000),
                                                    limits.get("longest", 3)))
    return got


def test_phrases_of_random_texts(spark):
    rng = random.Random(2)
    words = ["The", "the", "of", "é", "New", "york", "City", "a-b", "漢字", "x" * 50]
    rows = []
    for i in range(500):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " \r\n"])
                       for _ in range(rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "fr", None, "und"])))
    rows += [(None, "en"), ("", None), ("the new york city " * 20_000, "en"), (" , ", "xx"), *rows[:30]]
    assert len(compared(spark, rows, least=3)) > 300
    assert len(compared(spark, rows, least=5, top=7)) == 21
    compared(spark, rows[:200], least=2, longest=4)


def test_given_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    assert sorted(tuple(r) for r in find_collocations(docs).collect()) == sorted(plain_collocations(rows, 10, 2000))


def test_no_rows(no_docs):
    assert find_collocations(no_docs).count() == 0
