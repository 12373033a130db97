"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.exact_dedup import DigestIndex, drop_exact_copies
from tillhouse.llm.language_id import N, UNKNOWN, learn_languages, with_language
from tillhouse.llm.mixing import mixed_documents
from tillhouse.llm.near_dedup import drop_near_copies
from tillhouse.llm.packing import pack_sequences
from tillhouse.llm.scratch import Scratch
from tillhouse.sources.tables import table_path

LEAST_LANGUAGE_SCORE = 0.05
"""Share of a text's n-grams that its language must know; below it the text is in no known language."""
LEAST_JUDGED_BYTES = round(1 / LEAST_LANGUAGE_SCORE) + N - 1
"""Shorter texts have too few n-grams for a share as small as the least score."""


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in.

    Texts too short to judge stay if they have a letter.
    """
    judged = with_language(docs.select("text", F.struct(*docs.columns).alias("row")), learn_languages(docs))
    known = (F.col("score") >= LEAST_LANGUAGE_SCORE) | (F.octet_length("text") < LEAST_JUDGED_BYTES)
    kept = judged.where((F.col("lang_pred") != UNKNOWN) & known)
    return kept.select("row.*")


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside."""
    return drop_exact_copies(docs, DigestIndex(spark, Scratch(spark, "digest-index").folder))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 1024, in pieces of documents."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for place, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, folder), f"stage{place}")
        if place:
            scratch.drop(f"stage{place - 1}")
    return docs
