"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A batch of
documents is reduced to one row per digest and merge-joined with the index, which
is read where it lies; the rows that find no match, its anti-join, are appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bucketed import bucketed_table, with_stored
from tillhouse.llm.rows import KEYS, key_columns, matched
from tillhouse.llm.scratch import Scratch

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space; NULL counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


class DigestIndex:
    """Digests of all texts seen so far, with the document that stands for each.

    ``folder`` holds the index and may be opened again by later sessions with the same
    number of ``buckets``.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self._spark = spark
        self.folder = folder
        self.buckets = buckets

    def add(self, docs: DataFrame) -> DataFrame:
        """Judge each document of a batch and remember its new texts.

        Returns ``doc_id``, ``digest``, ``keep_id``, ``copies`` and ``kept`` for every row.
        Of equal texts in a batch the longest original stays, then the smallest id (NULL
        last); a text that an earlier batch brought keeps its document.  ``copies`` counts
        the equal texts of the batch that brought it.  Adding a batch again gives the same
        answer, so a job that failed half-way can simply be repeated.
        """
        scratch = Scratch(self._spark, "digests")
        hashed = scratch.keep(docs.select(
            "doc_id", text_digest(F.col("text")).alias("digest"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"), *key_columns()), "hashed")
        best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col(KEYS[1])))
        groups = hashed.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("copies"))
        entry = F.struct(F.col("best.doc_id").alias("keep_id"), F.col(f"best.{KEYS[1]}").alias("keep_text"), "copies")
        with bucketed_table(self._spark, self.folder, "digest BINARY, keep_id BIGINT, keep_text BIGINT, copies BIGINT",
                            "digest", self.buckets) as table:
            judged = scratch.keep(with_stored(groups.select("digest", entry.alias("new")), table, "digest", self.buckets).select(
                "digest", F.coalesce(F.when(F.col("keep_text").isNotNull(), F.struct("keep_id", "keep_text", "copies")), "new")
                .alias("entry"), F.col("keep_text").isNull().alias("is_new")), "judged")
            judged.where("is_new").select("digest", "entry.*").repartition(self.buckets, "digest").write.insertInto(table)
        index = judged.select("digest", "entry.*")
        kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col(KEYS[1]) == F.col("keep_text"))
        return hashed.join(index, "digest").withColumn("kept", kept)


def drop_exact_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; one row for each text."""
    return matched(docs, index.add(docs).where("kept").select(*KEYS).distinct()).drop(*KEYS)
