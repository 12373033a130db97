"""Jobs over a folder of corpus tables: each reads ``documents`` (or the table named in its
text), applies one operator with production settings, and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.collocations import find_collocations
from tillhouse.llm.exact_dedup import DigestIndex
from tillhouse.llm.hamming_search import nearest_codes, sign_codes
from tillhouse.llm.language_id import learn_languages, with_language
from tillhouse.llm.license_scan import scan_licenses
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_dedup import near_duplicates
from tillhouse.llm.packing import pack_sequences, token_count
from tillhouse.llm.repeated_text import remove_repeats
from tillhouse.llm.scratch import Scratch
from tillhouse.llm.secret_scan import RULES, SecretLedger
from tillhouse.llm.sharding import shard_documents
from tillhouse.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def balanced_shards(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, and nearly so in tokens and rows."""
    tokens = token_count(F.col("text"), ranks_file or _ranks_file())
    return shard_documents(_table(spark, folder), shards=8, tokens=tokens).select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens")


def packed_sequences(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """All documents as pieces of 1024-token sequences, with a checksum of each piece's ids.

    ``ranks_file`` is the byte-level BPE vocabulary, by default that of ``TOKENIZER_DIR``.
    """
    return pack_sequences(_table(spark, folder), ranks_file or _ranks_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays of all equal texts, against a new digest index."""
    index = DigestIndex(spark, Scratch(spark, "digest-index").folder)
    return index.add(_table(spark, folder)).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources, weighted 3, 1, 2, takes from each document."""
    return mix_sources(_table(spark, folder), weights=(3, 1, 2), share=1.5, most_copies=2).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, folder)
    filters = learn_languages(docs.where(~held_out()))
    return with_language(docs, filters).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: five-word shingles, similarity 0.75."""
    return near_duplicates(_table(spark, folder), percent=75, size=5).select(
        "doc_id", "n_shingles", "component_id", "kept")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    return remove_repeats(_table(spark, folder), length=200).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in every document."""
    return scan_licenses(_table(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` to every fiftieth, by the signs of their numbers."""
    return nearest_codes(sign_codes(_table(spark, folder, "embeddings")), F.col("id") % 50 == 0, k=10)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return find_collocations(_table(spark, folder), least=10, longest=3, inside_percent=50, top=2000)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, against a new ledger.

    ``base_sha256`` covers the first three kinds of secrets, ``spans`` all.
    """
    found = SecretLedger(spark, Scratch(spark, "secret-ledger").folder).scan(_table(spark, folder))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = [rule.kind for rule in RULES[:3]]
    return found.select("doc_id", *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(of(*base)).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
