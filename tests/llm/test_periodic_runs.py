"""Runs of repeated words, against a plain reading of their definition."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np

from tillhouse.llm.periodic_runs import find_periodic_runs, periodic_runs


def plain_runs(words, least=12):
    """Every longest stretch with a smallest period, by trying all lags at all places."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        begin = 0
        for i in range(len(words) - lag + 1):
            if i == len(words) - lag or words[i] != words[i + lag]:
                length = i - begin + lag
                if i > begin and length >= max(least, 2 * lag):
                    found.setdefault((begin, length), lag)
                begin = i + 1
    return sorted(((s, n, lag) for (s, n), lag in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def runs_of(texts, least):
    first = np.cumsum([0, *map(len, texts)])
    ids = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
    text, runs = periodic_runs(np.array([ids[w] for t in texts for w in t], dtype=np.int64), first, least)
    return [[(int(s - first[i]), int(n), int(p)) for s, n, p in runs[text == i]] for i in range(len(texts))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab", max_size=60), min_size=1, max_size=4), st.integers(2, 12))
def test_all_runs_of_two_words(texts, least):
    assert runs_of(texts, least) == [plain_runs(t, least) for t in texts]


def test_planted_runs_in_random_words():
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        words = rng.choices([f"w{i}" for i in range(40)], k=rng.randint(0, 300))
        for _ in range(rng.randint(0, 3)):
            unit = rng.choices(["x", "y", "z", "w1", "w2"], k=rng.randint(1, 30))
            at = rng.randint(0, len(words))
            words[at:at] = (unit * 9)[:rng.randint(1, 9 * len(unit))]
        texts.append(words)
    assert runs_of(texts, 12) == [plain_runs(t) for t in texts]


def test_sequence_without_overlaps():
    """The Thue-Morse sequence, on which polynomial hashes collide."""
    words = [bin(i).count("1") % 2 for i in range(4096)]
    assert runs_of([words], 12) == [plain_runs(words)]


def test_long_texts_end_soon():
    rng = random.Random(4)
    # Each block holds the only partner of a word in the next one, so a pass splits off one block.
    peeled = [w for i in range(20_000) for w in (f"m{i}", *rng.choices("abcdefgh", k=10), f"m{i + 1}")]
    same, runs = runs_of([["x"] * 500_000, peeled], 12)
    assert same == [(0, 500_000, 1)] and len(runs) < 50


def test_rows(spark, docs, rows):
    texts = ["spam  ham\n" * 10, "a b c " * 3 + "a b c d", "a " * 11, "é x" * 1 + " é x" * 8, None, "", " \t "]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = find_periodic_runs(docs.select("doc_id", "text").unionByName(more)).collect()
    wanted = []
    for doc_id, text in [(r[0], r[1]) for r in rows] + [(1000 + i, t) for i, t in enumerate(texts)]:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        wanted.append((doc_id, len(words), runs, collapsed([w.decode() for w in words], runs)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


def test_clashing_columns_and_no_rows(spark, no_docs):
    odd = spark.createDataFrame([(1, "a b " * 9, "x", 2)], "doc_id int, text string, runs string, n_words int")
    assert find_periodic_runs(odd.withColumn("doc_id", odd.doc_id.cast("bigint"))).first().runs[0].length == 18
    assert find_periodic_runs(no_docs).count() == 0
