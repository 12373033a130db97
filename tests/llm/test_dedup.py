"""Exact, near and passage deduplication against brute force."""

import collections
import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.llm import near_dedup
from tillhouse.llm.exact_dedup import DigestIndex, drop_exact_copies
from tillhouse.llm.near_dedup import drop_near_copies, near_duplicates
from tillhouse.llm.repeated_text import longest_previous_factors, remove_repeats


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]+", "", text or "")


def test_exact_copies_against_a_plain_grouping(spark, docs, rows, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    found = index.add(docs).collect()
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[bare(text)].append((-len(text or ""), doc_id is None, doc_id or 0))
    best = {hashlib.sha256(t.encode()).digest(): (min(g), len(g)) for t, g in groups.items()}
    assert len(found) == len(rows)
    for row in found:
        (_, unnamed, doc_id), copies = best[bytes(row.digest)]
        assert (row.keep_id, row.copies) == (None if unnamed else doc_id, copies)
    kept = drop_exact_copies(docs, DigestIndex(spark, str(tmp_path / "other"), buckets=4))
    assert kept.columns == docs.columns
    assert sorted(bare(r.text) for r in kept.collect()) == sorted(groups)

    again = {(r.doc_id, bytes(r.digest)): r.keep_id for r in index.add(docs).collect()}
    assert again == {(r.doc_id, bytes(r.digest)): r.keep_id for r in found}
    more = spark.createDataFrame([(900, "Short TEXT\there"), (901, "new")], "doc_id bigint, text string")
    assert {r.doc_id: r.kept for r in index.add(more).collect()} == {900: False, 901: True}


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_against_all_pairs(docs, rows):
    sets = {doc_id: shingle_set(text) for doc_id, text, *_ in rows if doc_id is not None}
    least = {i: i for i in sets}
    changed = True
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id, row.kept) == (
                len(sets[row.doc_id]), least[row.doc_id], row.doc_id == least[row.doc_id])
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(least.values()))
    assert ids.count(None) == 1  # "no id"; the other one equals a document with an id


def test_pages_of_one_template_only_meet_their_copies(spark, monkeypatch):
    template = " ".join(f"t{i}" for i in range(164))
    pages = [(i, template + "".join(f" p{i}w{k}" for k in range(40))) for i in range(300)]
    pages += [(1000 + i, f"{pages[i][1]} end") for i in range(5)]
    met = []

    def counted(rare, percent, offered=near_dedup._offered):
        sets = offered(rare, percent)
        others = rare.select("shingle", F.col("node").alias("other"))
        pairs = sets.join(others, "shingle").where("node <> other").select(F.least("node", "other"), F.greatest("node", "other"))
        met.extend(sorted(tuple(pair) for pair in pairs.distinct().collect()))
        return sets

    monkeypatch.setattr(near_dedup, "_offered", counted)
    found = {r.doc_id: r.component_id for r in near_duplicates(
        spark.createDataFrame(pages, "doc_id bigint, text string")).collect()}
    assert found == {i: i % 1000 for i, _ in pages}
    assert met == [(i, 1000 + i) for i in range(5)]


@pytest.mark.parametrize("length", [2, 3, 8, 13, 16])
def test_longest_previous_factors_against_all_earlier_places(length):
    rng = np.random.default_rng(length)
    for letters in (1, 2, 3, 20):
        data = rng.integers(0, letters, 120).astype(np.uint8)
        starts = np.flatnonzero(rng.random(121 - length) < 0.8)
        factors, sources = longest_previous_factors(data, starts, length)

        def common(a, b):
            return next((k for k in range(length) if data[a + k] != data[b + k]), length)

        for i, start in enumerate(starts):
            assert factors[i] == max((common(start, s) for s in starts[:i]), default=0)
            assert not factors[i] or (sources[i] < i and common(start, starts[sources[i]]) == factors[i])


def removed_bytes(texts, length, keep_first):
    places = collections.defaultdict(list)
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places[text[at:at + length]].append((i, at))
    marks = [bytearray(len(t)) for t in texts]
    for found in places.values():
        for i, at in found[1 if keep_first else 0:] if len(found) > 1 else []:
            marks[i][at:at + length] = b"\1" * length
    return [bytes(b for b, m in zip(t, mark) if not m) for t, mark in zip(texts, marks)]


def test_repeated_passages_against_every_window(docs, rows):
    named = {r[0]: (r[1] or "").encode() for r in rows if r[0] is not None}
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    for keep_first, most in ((False, 8192), (True, 8192), (False, 2), (True, 2)):
        expected = dict(zip(sorted(named), removed_bytes([named[i] for i in sorted(named)], 200, keep_first)))
        found = remove_repeats(unique, 200, keep_first, most).collect()
        assert {r.doc_id: bytes(r.kept) for r in found} == expected
        for row in found:
            cut = sum(s.end - s.start for s in row.removed)
            assert row.n_bytes - cut == len(row.kept)


def test_repeated_rows_repeat_each_other(spark):
    text = "".join(map(chr, range(33, 126))) * 3
    docs = spark.createDataFrame([(1, text[:250]), (1, text[:250]), (2, None)], "doc_id bigint, text string")
    assert sorted((r.doc_id, len(r.kept)) for r in remove_repeats(docs).collect()) == [(1, 0), (1, 0), (2, 0)]


def test_empty_tables(spark, no_docs, tmp_path):
    assert DigestIndex(spark, str(tmp_path / "i"), buckets=2).add(no_docs).isEmpty()
    assert near_duplicates(no_docs).isEmpty()
    assert remove_repeats(no_docs).agg(F.count("*")).first()[0] == 0
