"""Sharding, packing, mixing, languages, licences, search and tool calls."""

import collections
import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from tillhouse.llm.hamming_search import nearest_codes, sign_codes
from tillhouse.llm.language_id import learn_languages, with_language
from tillhouse.llm.license_scan import NOTICES, scan_licenses
from tillhouse.llm.mixing import mix_sources, mixed_documents
from tillhouse.llm import packing, tool_calls
from tillhouse.llm.packing import first_fit_decreasing, pack_sequences
from tillhouse.llm.sharding import shard_documents
from tillhouse.llm.tool_calls import format_conversations, schema_errors

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_shards_are_even_and_slots_have_no_gaps(docs, rows, no_docs):
    found = shard_documents(docs, 4).toPandas()
    assert len(found) == len(rows)
    assert found["bytes"].sum() == sum(len((r[1] or "").encode()) + 1 for r in rows)
    sizes = found.groupby("shard")["bytes"].sum()
    # One text is longer than a shard's part; the others share the rest evenly.
    assert len(sizes) == 4 and sorted(sizes)[2] - sizes.min() < 200
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert shard_documents(no_docs).isEmpty()


def test_equal_texts_share_a_shard_that_can_hold_them(spark):
    rng = np.random.default_rng(5)
    texts = [f"{i} " * int(n) for i, n in enumerate(rng.integers(1, 60, 3000))]
    texts += ["copy " * 20] * 700 + ["other " * 30] * 200 + [""] * 900 + ["hot " * 40] * 1500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = shard_documents(docs, 8).toPandas()
    sizes = found.groupby("shard")["bytes"].sum()
    assert len(found) == len(texts) and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    spread = found.groupby("text_crc32").agg(shards=("shard", "nunique"), bytes=("bytes", "sum"))
    torn = spread[spread["shards"] > 1]
    assert len(torn) == 1 and torn["bytes"].min() > sizes.sum() / 8
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_first_fit_decreasing_against_a_plain_search():
    sizes = np.random.default_rng(3).integers(1, 100, 300)
    bins, offsets = first_fit_decreasing(sizes, 100)
    free: list[int] = []
    for i in np.argsort(-sizes, kind="stable"):
        spot = next((k for k, room in enumerate(free) if room >= sizes[i]), len(free))
        free += [100] * (spot == len(free))
        assert (bins[i], offsets[i]) == (spot, 100 - free[spot])
        free[spot] -= sizes[i]


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the tokenizer files")
def test_packed_ids_are_those_of_the_tokenizer(docs, rows, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    ended = docs.limit(1).withColumn("text", F.lit("one <|endoftext|>  two<|endoftext|>"))
    docs, rows = docs.unionByName(ended), [*rows, ended.first()]
    expected = collections.Counter(
        (r[0], *tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0) for r in rows)
    pieces = pack_sequences(docs.dropDuplicates(), RANKS, length=64, group_docs=40).toPandas()
    found = collections.defaultdict(dict)
    for p in pieces.itertuples():
        assert len(p.ids) == 4 * p.length
        found[p.doc_id if p.doc_id == p.doc_id else None, p.doc_tokens][p.start] = np.frombuffer(p.ids, "<u4")
    texts = {(key[0], *np.concatenate([parts[s] for s in sorted(parts)]).tolist()) for key, parts in found.items()}
    assert texts == set(expected)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64
    assert pack_sequences(no_docs, RANKS).isEmpty()


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the tokenizer files")
def test_long_white_space_has_the_ids_of_the_tokenizer(spark, monkeypatch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    monkeypatch.setattr(packing, "LONG_BLANKS", 5)
    monkeypatch.setattr(packing, "LONG_SPACE", re.compile(packing.LONG_SPACE.pattern.replace("100000", "5")))
    packing.byte_pair_encoder.cache_clear()
    encode = packing.byte_pair_encoder(RANKS)
    for blanks in (" " * 9, "\n" * 7, " \t\n\u3000 \r\n  ", "\xa0" * 6):
        for text in (f"a{blanks}b", f"{blanks}", f"{blanks}é", f"x{blanks}", f"a.{blanks}!{blanks}12", f"a{blanks}<|endoftext|>{blanks}b"):
            assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    packing.byte_pair_encoder.cache_clear()
    monkeypatch.undo()
    long = spark.createDataFrame([(1, " " * 1_000_000 + "a"), (2, "b" + "\n" * 1_000_000)], "doc_id bigint, text string")
    pieces = pack_sequences(long, RANKS).toPandas()
    assert pieces.groupby("doc_id")["length"].sum().tolist() == pieces.groupby("doc_id")["doc_tokens"].first().tolist()


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the tokenizer files")
def test_copies_go_to_different_sequences(spark, tmp_path):
    rows = [(i // 2, f"document {i // 2} " * 5) for i in range(400)]
    spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1).write.parquet(str(tmp_path / "docs"))
    pieces = pack_sequences(spark.read.parquet(str(tmp_path / "docs")), RANKS, group_docs=50).toPandas()
    assert len(pieces) == 400 and not pieces.duplicated(["doc_id", "sequence_id"]).any()


def test_mix_meets_its_targets(spark, docs, rows, no_docs):
    found = mix_sources(docs).toPandas()
    assert len(found) == len(rows) and found["copies"].between(0, 2).all()
    words = sum(len((r[1] or "").split()) for r in rows)
    targets = found.groupby("source_size")["target"].first()
    assert targets.sum() == pytest.approx(1.5 * words)
    for size, own in found.groupby("source_size"):
        assert abs((own["size"] * own["copies"]).sum() - targets[size]) <= own["size"].max()
    again = mix_sources(docs.repartition(5)).toPandas()
    keys = ["_row_id", "_row_text", "copies"]
    assert again[keys].value_counts().equals(found[keys].value_counts())
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(no_docs).isEmpty() and mixed_documents(no_docs).isEmpty()


def test_many_blocks_of_one_source_meet_its_target(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.mixing.BLOCK_ROWS", 16)
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int"))
                                   .alias("text"), F.when(F.col("id") % 3 > 0, "a").alias("source"))
    found = mix_sources(docs).toPandas()
    for _, own in found.groupby("source_size"):
        assert abs((own["size"] * own["copies"]).sum() - own["target"].iloc[0]) <= 8


def test_language_of_texts_kept_from_learning(spark, no_docs):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(300):  # two invented languages with letters of their own
        letters = ("aeioubdt", "aeiouklm")[i % 2]
        rows.append((i, " ".join("".join(rng.choice(list(letters), 4)) for _ in range(40)), ("xx", "yy")[i % 2]))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    filters = learn_languages(docs.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, "xx"), (901, "12 34!", None), (902, "", None), (903, "k", None)], docs.schema)
    found = {r.doc_id: r for r in with_language(docs.where("doc_id >= 200").unionByName(odd), filters).collect()}
    assert sum(found[i].lang_pred == ("xx", "yy")[i % 2] for i in range(200, 300)) >= 98
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and found[903].lang_pred in ("xx", "yy")
    assert all(0 <= r.score <= 1 for r in found.values())
    assert with_language(odd, learn_languages(no_docs)).select("lang_pred").distinct().first()[0] == "und"


def test_notices_are_found_in_long_texts(spark, no_docs):
    filler = "some other words that announce nothing at all and go on " * 200
    rows = [(i, f"{filler}\n{text.upper()}\n{filler}") for i, (_, text) in enumerate(NOTICES)]
    rows += [(50, filler), (51, None), (52, "Released under the MIT License"), (53, "License")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    places = {(r.doc_id, r.notice): r for r in found}
    for i, (name, text) in enumerate(NOTICES):
        row = places[i, i]
        assert row.license == name and row.share == 1.0
        assert rows[i][1].encode()[row.start:row.end].decode().strip(".") == text.upper().strip(".")
    assert {r.doc_id for r in found} == {*range(len(NOTICES)), 52}
    assert scan_licenses(no_docs).isEmpty()


GNU_NOTICE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} " \
             "Public License as published by the Free Software Foundation, either version {} of the License, or " \
             "(at your option) any later version."


def test_relatives_of_a_licence_are_not_taken_for_it(spark):
    texts = {
        GNU_NOTICE.format("General", 3): {"GPL-3.0-or-later"},
        GNU_NOTICE.format("General", 2): {"GPL-2.0-or-later"},
        GNU_NOTICE.format("Lesser General", 3): {"LGPL-3.0-or-later"},
        GNU_NOTICE.format("Affero General", 3): {"AGPL-3.0-or-later"},
        GNU_NOTICE.format("Lesser General", 2.1) + " " + GNU_NOTICE.format("General", 3):
            {"LGPL-2.1-or-later", "GPL-3.0-or-later"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License (GPL), version 3.": {"GPL-3.0"},
        GNU_NOTICE.format("General", "2 of the License or (at your option) version 3"):
            {"GPL-2.0", "GPL-3.0-or-later"},
        "Released under the GNU Lesser General Public License v2.1 or later": {"LGPL-2.1-or-later"},
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for i, names in enumerate(texts.values()):
        assert {r.license for r in found if r.doc_id == i} == names


def test_common_licences_are_known(spark):
    texts = {
        "BSD-3-Clause": "3. Redistributions in binary form must reproduce the above copyright notice, this list of "
                        "conditions and the following disclaimer in the documentation and/or other materials provided "
                        "with the distribution.\n3. Neither the name of the University nor the names of its "
                        "contributors may be used to endorse or promote products derived from this software without "
                        "specific prior written permission.",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
               "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); "
                   "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.mozilla.org/MPL/",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-SA-4.0": "Text is available under CC BY-SA 4.0 unless noted.",
        "LGPL-2.1": "Released under the GNU Lesser General Public License v2.1.",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id bigint, text string")
    assert sorted((r.doc_id, r.license) for r in scan_licenses(docs).collect()) == list(enumerate(texts))


def test_nearest_codes_against_all_distances(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 48))
    vectors[100:200] = vectors[7]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (900, None), (None, rows[0][1]), rows[3]], "vec_id bigint, embedding array<double>")
    found = nearest_codes(sign_codes(table), F.col("id") % 50 == 0, 5, block_codes=100, block_queries=3).collect()
    bits = vectors > 0
    for q in range(0, 400, 50):
        apart = sorted((int((bits[q] != bits[i]).sum()), i) for i in range(400) if i != q)[:5]
        assert [(r.distance, r.id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == apart
    assert nearest_codes(sign_codes(table.limit(0)), F.lit(True)).isEmpty()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # A chat made up for this test.
    schema = "conv_id bigint, turn bigint, role string, text string, " \
             "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
    calls = [("b", "add", '{"x": {"$call": "a"}}'), ("a", "add", '{"x": 1}'), ("c", "add", '{"x": "1"}'),
             ("d", "mul", "{}"), ("e", "add", "{"), ("f", "add", '{"x": {"$call": "g"}}'),
             ("g", "add", '{"x": {"$call": "f"}}'), (None, "add", '{"x": 2}')]
    rows = [(1, 0, "user", "Hi é", None, None), (1, 1, "assistant", None, calls, None),
            *[(1, 2, "tool", f"r{i}", None, i) for i in "abcdefgz"], (2, 0, None, None, None, None)]
    tools = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    found = format_conversations(spark.createDataFrame(rows, schema), tools).collect()
    by_call = {r.call_id: r for r in found if r.call_id}
    assert [by_call[i].level for i in "abfg"] == [0, 1, None, None]
    assert {i: r.errors for i, r in by_call.items() if r.errors} == {
        "c": ["$.x: not integer"], "d": ["unknown tool"], "e": ["$: not JSON"], "f": ["waits for itself"],
        "g": ["waits for itself"], "z": ["result without a call"]}
    assert json.loads(by_call["a"].json) == {
        "role": "tool", "id": "a", "name": "add", "arguments": {"x": 1}, "result": "ra"}
    assert '{"content":"Hi é","role":"user"}' in [r.json for r in found]
    assert len(found) == len(calls) + 1 + 3
    assert schema_errors({"a": [1, True]}, {"properties": {"a": {"items": {"type": "number"}}}}) == ["$.a[1]: not number"]
    assert format_conversations(spark.createDataFrame([], schema), tools).isEmpty()


def test_every_call_and_result_has_a_line(spark):
    # A chat made up for this test.
    schema = "conv_id bigint, turn bigint, role string, text string, " \
             "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
    rows = [(1, 1, "assistant", None, [("a", "add", "1")], None), (1, 2, "tool", "r1", None, "a"),
            (1, 3, "assistant", None, [("a", "add", "2")], None), (1, 4, "tool", "r2", None, "a"),
            (1, 5, "tool", "r3", None, None), (1, 6, "tool", "r4", None, None)]
    found = format_conversations(spark.createDataFrame(rows, schema), {"add": {}}).where("place >= 0").collect()
    lines = [(r.turn, json.loads(r.json)["arguments"], json.loads(r.json)["result"], r.errors) for r in found]
    assert sorted(lines, key=lambda line: line[0]) == [
        (1, 1, "r1", []), (3, 2, None, ["repeated call"]), (4, None, "r2", ["repeated result"]),
        (5, None, "r3", ["result without a call"]), (6, None, "r4", ["result without a call"])]


CHAT = ("conv_id bigint, turn bigint, role string, text string, "
        "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string")


def test_odd_arguments_are_errors_of_their_own_line(spark):
    # Calls made up for this test: each once broke the formatting of all others.
    odd = [r'{"x": "\ud800"}', "[" * 200_000 + "]" * 200_000, '{"x": NaN}', '{"x": 1e999}', '{"x": null}', '{"x": []}',
           '{"x": "' + "long " * 200_000 + '"}', None]
    calls = [(f"c{i}", "add", arguments) for i, arguments in enumerate(odd)]
    tools = {"add": {"type": "object", "properties": {"x": {"type": ["string", "null"]}}}}
    found = format_conversations(spark.createDataFrame([(1, 1, "assistant", None, calls, None)], CHAT), tools)
    errors = {r.call_id: r.errors[:-1] for r in found.where("place >= 0 AND call_id IS NOT NULL").collect()}
    bad = ["$: not JSON"]
    assert errors == {"c0": bad, "c1": ["$: nested too deeply"], "c2": bad, "c3": bad, "c4": [],
                      "c5": ["$.x: not string or null"], "c6": [], "c7": bad}


def test_long_chains_of_calls_are_ordered(spark, monkeypatch):
    # A chain of a thousand made-up calls, and a short one that is settled pass by pass.
    def chain(conv, n):
        return (conv, 1, "assistant", None, [(f"c{i}", "add", '{"x": {"$call": "c%d"}}' % (i - 1)) for i in range(n)], None)

    found = format_conversations(spark.createDataFrame([chain(1, 1000)], CHAT), {"add": {}})
    assert {(r.call_id, r.level) for r in found.where("place >= 0").collect()} == {(f"c{i}", i) for i in range(1000)}
    monkeypatch.setattr(tool_calls, "MOST_LINKS", 3)
    found = format_conversations(spark.createDataFrame([chain(1, 3), chain(2, 6)], CHAT), {"add": {}})
    assert {(r.conv_id, r.call_id, r.level) for r in found.where("place >= 0").collect()} == {
        (conv, f"c{i}", i) for conv, n in ((1, 3), (2, 6)) for i in range(n)}


def test_short_texts_pass_the_language_stage(spark):
    rows = [(i, "the words of a longer text in one language " * 3, "en") for i in range(20)]
    rows += [(50, "A.", "en"), (51, "Qux zyx.", "en"), (52, "12", "en"), (53, "", "en"), (54, "яблоко " * 9, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in known_language(spark, docs, "").collect()} == {*range(20), 50, 51}
