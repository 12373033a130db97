"""Scanning every version of every document for secrets, each text once.

Texts are addressed by their content.  A ledger holds which rules, in which version, have
scanned which text and what they found, so a batch only scans what is new: texts that the
ledger lacks, and known texts for rules that were added or changed.  Findings are then
joined back to all documents with that text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.bucketed import bucketed_table, with_stored
from tillhouse.llm.scratch import Scratch


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (leftmost, not overlapping) whose ``group`` has ``least`` characters.

    A match that is too short still uses up its characters.  Change ``version`` along with
    the pattern, so that known texts are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", ASSIGNED, group=2, least=8),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("repository", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]{10,}"),
)
"""Values given to names like password, cloud access keys, long hexadecimal strings, private
keys, and access tokens of code hosts and chat services."""

_SPAN = "struct<rule:string,start:int,end:int>"


def _matches(rule: Rule, missing: Column) -> Column:
    """For each match of a rule in ``text``: characters since the last one, its length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    between = F.transform(F.split("text", rule.pattern, -1), F.char_length)
    judged = F.transform(found, lambda m: F.struct(
        F.char_length(m).alias("length"),
        (F.char_length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least).alias("counts")))
    steps = F.zip_with(F.slice(between, 1, F.size(judged)), judged, lambda gap, match: F.struct(
        F.lit(rule.id).alias("rule"), gap.alias("gap"), match["length"].alias("length"), match["counts"].alias("counts")))
    return F.when(F.array_contains(missing, rule.id) & F.col("text").rlike(rule.pattern), steps)


def find_spans(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blob`` and ``spans`` of texts with a unique ``blob``, by the rules listed in ``missing``."""
    steps = texts.select("blob", F.explode(F.array(*[_matches(rule, F.col("missing")) for rule in rules])).alias("steps"))
    steps = steps.select("blob", F.posexplode("steps").alias("place", "step")).select("blob", "place", "step.*")
    before = Window.partitionBy("blob", "rule").orderBy("place")
    placed = steps.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before).cast("int"))
    span = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    return placed.where("counts").groupBy("blob").agg(F.collect_list(span).alias("spans"))


class SecretLedger:
    """What each rule has found in each text so far.

    ``folder`` holds the ledger and may be opened again by later sessions with the same
    number of ``buckets`` and with other rules.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: tuple[Rule, ...] = RULES, buckets: int = 64):
        self._spark = spark
        self.folder = folder
        self.rules = rules
        self.buckets = buckets

    def scan(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``blob`` (SHA-256 of the text) and ``spans`` of every row of ``docs``.

        A span has its rule's ``kind`` and its ``start`` and ``end`` in characters, end exclusive.
        Spans come by start, then in the order of the rules.  A NULL text counts as empty and has
        none; repeated rows each give a row; other columns are ignored.

        Scanning a batch again changes nothing, so a job that failed half-way can be repeated.
        """
        scratch = Scratch(self._spark, "secrets")
        text = F.coalesce("text", F.lit(""))
        docs = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("blob"))
        paths = scratch.keep(docs.select("doc_id", "blob"), "paths")
        wanted = F.array(*[F.lit(rule.id) for rule in self.rules])
        with bucketed_table(self._spark, self.folder, f"blob BINARY, rules ARRAY<STRING>, spans ARRAY<{_SPAN}>",
                            "blob", self.buckets) as table:
            stored = with_stored(paths.select("blob").distinct(), table, "blob", self.buckets).groupBy("blob").agg(
                F.flatten(F.collect_list("rules")).alias("rules"), F.flatten(F.collect_list("spans")).alias("spans"))
            known = scratch.keep(stored.select("blob", "spans", F.array_except(wanted, "rules").alias("missing")), "known")
            todo = known.where("size(missing) > 0").select("blob", "missing")
            # One copy of each text leaves each task; copies are not gathered.
            texts = docs.groupBy("blob").agg(F.first("text").alias("text")).join(todo, "blob")
            spans = scratch.keep(find_spans(texts, self.rules), "spans")
            new = todo.join(spans, "blob", "left").select(
                "blob", F.col("missing").alias("rules"), F.coalesce("spans", F.array().cast(f"array<{_SPAN}>")).alias("spans"))
            new.repartition(self.buckets, "blob").write.insertInto(table)
        found = known.select("blob", F.explode("spans").alias("span")).unionByName(
            spans.select("blob", F.explode("spans").alias("span")))
        places = F.create_map(*[F.lit(x) for i, rule in enumerate(self.rules) for x in (rule.id, i)])
        ordered = found.where(F.array_contains(wanted, F.col("span.rule"))).groupBy("blob").agg(F.sort_array(
            F.collect_set(F.struct("span.start", places[F.col("span.rule")].alias("place"), "span.end"))).alias("found"))
        kinds = F.array(*[F.lit(rule.kind) for rule in self.rules])
        spans = F.transform("found", lambda s: F.struct(
            F.get(kinds, s["place"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
        return paths.join(ordered, "blob", "left").select("doc_id", "blob", F.coalesce(spans, none).alias("spans"))
