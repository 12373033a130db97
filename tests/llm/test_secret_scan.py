"""Secret spans against Python's regular expressions.  All secrets here are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tillhouse.llm.bucketed import bucketed_table, with_stored
from tillhouse.llm.scratch import Scratch
from tillhouse.llm.secret_scan import ASSIGNED, RULES, Rule, SecretLedger

PLAIN = [
    ("assign", re.compile(ASSIGNED.replace("(?i)", "(?ai)"), 0), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ("private_key", re.compile("-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"), 0, 0),
    ("repository", re.compile("gh[oprsu]_[A-Za-z0-9]{36,}"), 0, 0),
    ("chat", re.compile("xox[abprs]-[A-Za-z0-9-]{10,}"), 0, 0),
]


def plain_spans(text):
    found = [(m.start(), place, kind, m.end()) for place, (kind, pattern, group, least) in enumerate(PLAIN)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def spans_of(ledger, docs):
    return sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in ledger.scan(docs).collect()), key=repr)


@pytest.fixture
def folder_of_ledger(spark):
    return Scratch(spark, "ledger").folder


def made_up_texts():
    rng = random.Random(8)
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", "'", '"', " ", "  ", ":", "=", "==", "AKIA", "ABCDEFGH1234",
             "0123456789abcdef", "é🙂", "short", "long-enough/value", "\n", "ghp_", "x" * 40, "xoxb-", "-----BEGIN RSA PRIVATE KEY-----"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    return [*texts, None, "", "secret: token: abcdefghij", "token=" * 3000 + "abcdefgh", "token" + " " * 1_000_000 + "= abcdefghi",
            "a0" * 500_000, "password = '12345678' " * 20_000, *texts[:50]]


def test_spans_of_made_up_texts(spark, folder_of_ledger):
    rows = [(i, t, "x", "y") for i, t in enumerate(made_up_texts())] + [(None, "AKIA" + "Z" * 12, "x", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string, blob string")
    got = spans_of(SecretLedger(spark, folder_of_ledger), docs)
    assert got == sorted(((i, plain_spans(t)) for i, t, *_ in rows), key=repr)
    assert sum(bool(s) for _, s in got) > 200


def test_only_new_texts_and_rules_are_scanned(spark, folder_of_ledger):
    ledger = SecretLedger(spark, folder_of_ledger, RULES[:2], buckets=4)
    scanned = lambda: sorted((r.blob.hex()[:6], *sorted(r.rules)) for r in spark.read.parquet(folder_of_ledger).collect())
    first = spark.createDataFrame([(1, "AKIA" + "A" * 12), (2, "clean"), (3, "clean")], "doc_id bigint, text string")
    before = spans_of(ledger, first)
    assert len(scanned()) == 2
    assert spans_of(ledger, first) == before and len(scanned()) == 2
    more = first.unionByName(spark.createDataFrame([(4, "token: 0123abcd"), (5, None)], first.schema))
    assert [len(s) for _, s in spans_of(ledger, more)] == [1, 0, 0, 1, 0]
    assert len(scanned()) == 4
    changed = (RULES[0], Rule("access", "AKI", version=2), Rule("word", "clean"))
    assert spans_of(SecretLedger(spark, folder_of_ledger, changed, buckets=4), more) == [
        (1, [("access", 0, 3)]), (2, [("word", 0, 5)]), (3, [("word", 0, 5)]), (4, [("assign", 0, 15)]), (5, [])]
    assert sorted(r[1:] for r in scanned()) == [("access@1", "assign@1")] * 4 + [("access@2", "word@1")] * 4


def test_no_rows_and_clashing_columns(spark, folder_of_ledger):
    assert spans_of(SecretLedger(spark, folder_of_ledger), spark.createDataFrame([], "doc_id bigint, text string")) == []
    docs = spark.createDataFrame([(1, "x")], "doc_id bigint, text string").withColumn("rules", F.lit(1))
    assert spans_of(SecretLedger(spark, folder_of_ledger), docs) == [(1, [])]


def test_batches_are_joined_where_the_table_lies(spark, folder_of_ledger):
    batch = spark.range(1000).select(F.col("id").alias("key"))
    with bucketed_table(spark, folder_of_ledger, "key BIGINT, value BIGINT", "key", 4) as table:
        batch.select("key", (F.col("key") * 2).alias("value")).repartition(4, "key").write.insertInto(table)
        joined = with_stored(batch, table, "key", 4)
        assert joined.agg(F.sum("value")).first()[0] == 999_000
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert not spark.catalog.tableExists(table)
