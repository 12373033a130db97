"""Carrying decisions about documents back to their whole rows.

Operators decide on slim rows.  A decision is matched to its document by id and
a hash of the text, so rows without an id, or different texts under one id, keep
their own decisions.  Rows that repeat both are one document and come out once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["_row_id", "_row_text"]


def key_columns() -> list[Column]:
    """The key of a document's row, never NULL."""
    return [F.coalesce(F.col("doc_id"), F.lit(-1)).cast("bigint").alias(KEYS[0]),
            F.xxhash64("text").alias(KEYS[1])]


def matched(docs: DataFrame, decided: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose key is in ``decided`` (one row for each key), each document once."""
    keyed = docs.select("*", *key_columns())
    return keyed.join(decided.hint("merge"), KEYS, how).dropDuplicates(KEYS)
