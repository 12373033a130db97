"""Dealing documents to shards that are even in bytes, tokens and rows at once.

Vector bin packing: documents with equal texts form a group whose size is a vector, and
each group goes, largest first, to the shard where the dot product of that vector with
the shard's free capacity is highest.  The few groups that matter for a whole shard are
placed first; the others are packed in blocks, each of which fills the same shares of the
room that those left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.scratch import Scratch
from tillhouse.llm.words import word_count

BLOCK_TEXTS = 20_000
SLOT_ROWS = 100_000
LARGE = 100
"""A group is large from this part of a shard on, so there are fewer than that for each shard and size."""
SIZES = ["bytes", "tokens", "rows"]
EMPHASIS = np.array([16, 1, 0.25])
"""What each size counts in the dot product: shards must be even in bytes above all."""


def pack_groups(vectors: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Shard of each vector, largest bytes first, with bytes levelled at the end; uses up ``free``."""
    order = np.argsort(-vectors[:, 0], kind="stable")
    placed = np.zeros(len(vectors), dtype=np.int64)
    placed[order] = pack_vectors(vectors[order], free)
    level_bytes(vectors, placed, free)
    return placed


def pack_vectors(vectors: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Shard of each vector, placed in the given order where it meets the most free capacity.

    ``free`` has a row for each shard, in the units of the vectors, and is used up.
    """
    scale = EMPHASIS / np.maximum(free.sum(axis=0), 1e-9) ** 2
    out = np.zeros(len(vectors), dtype=np.int64)
    for i, vector in enumerate(vectors):
        out[i] = (free @ (vector * scale)).argmax()
        free[out[i]] -= vector
    return out


def level_bytes(vectors: np.ndarray, placed: np.ndarray, free: np.ndarray) -> None:
    """Move vectors from the fullest to the emptiest shard while that brings their bytes closer."""
    while True:
        full, empty = free[:, 0].argmin(), free[:, 0].argmax()
        gap = free[empty, 0] - free[full, 0]
        movable = np.flatnonzero((placed == full) & (vectors[:, 0] > 0) & (vectors[:, 0] < gap))
        if not len(movable):
            return
        best = movable[np.abs(vectors[movable, 0] - gap / 2).argmin()]
        free[full] += vectors[best]
        free[empty] -= vectors[best]
        placed[best] = empty


def shard_documents(docs: DataFrame, shards: int = 8, tokens: Column | None = None) -> DataFrame:
    """``shard`` and gapless ``slot`` of every row of ``docs``.

    Also returns ``doc_id``, ``bytes`` (UTF-8 bytes of the text plus 1; NULL: 1), ``tokens`` and
    ``text_crc32``.  ``tokens`` counts those of a row, by default its words.  Shards come out even
    in bytes, nearly so in tokens and rows.  Equal texts share a shard unless together they
    exceed an equal part of all bytes; only such a group is dealt in parts.  Repeated rows
    are rows of their own.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    rows = scratch.keep(docs.select(
        "doc_id", F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        (F.octet_length(text) + 1).cast("bigint").alias("bytes"),
        (word_count(F.col("text")) if tokens is None else tokens).cast("bigint").alias("tokens"),
        F.monotonically_increasing_id().alias("row")), "rows")
    texts = scratch.keep(rows.groupBy("text_hash").agg(
        F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")), "texts")
    n_texts, *total = texts.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(c), F.lit(0)) for c in SIZES]).first()
    is_large = F.lit(False)
    for size, whole in zip(SIZES, total):
        is_large = is_large | (F.col(size) * (LARGE * shards) > whole)

    # Fewer than 3 * LARGE * shards rows, whatever the size of the table.
    large = texts.where(is_large).toPandas().sort_values(["bytes", "text_hash"], ascending=[False, True])
    part = total[0] / shards
    parts = np.where(large["bytes"] > part, np.ceil(large["bytes"] * 8 / max(part, 1)), 1).astype(np.int64)
    counts = F.broadcast(docs.sparkSession.createDataFrame(
        list(zip(large["text_hash"].tolist(), parts.tolist())), "text_hash bigint, parts bigint"))
    parted = rows.join(counts, "text_hash", "left").withColumn("part", F.pmod("row", F.coalesce("parts", F.lit(1))))
    pieces = parted.where("parts > 1").groupBy("text_hash", "part").agg(
        F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")).toPandas() \
        if (parts > 1).any() else large.head(0).assign(part=0)
    pieces = pd.concat([large[parts == 1].assign(part=0), pieces]).sort_values(["text_hash", "part"])
    vectors = pieces[SIZES].to_numpy(dtype=float)
    free = np.tile(np.array(total, dtype=float) / shards, (shards, 1))
    placed = pack_groups(vectors, free)
    room = np.maximum(free, 0) / np.maximum(np.maximum(free, 0).sum(axis=0), 1e-9)

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("text_hash", kind="stable")
        sizes = block[SIZES].to_numpy(dtype=float)
        return pd.DataFrame({"text_hash": block["text_hash"], "shard": pack_groups(sizes, room * sizes.sum(axis=0))})

    blocks = max(1, -(-n_texts // BLOCK_TEXTS))
    small = texts.where(~is_large).withColumn("block", F.pmod("text_hash", F.lit(blocks)))
    small = scratch.keep(small.groupBy("block").applyInPandas(pack, "text_hash bigint, shard int"), "small")
    chosen = docs.sparkSession.createDataFrame(
        list(zip(pieces["text_hash"].tolist(), pieces["part"].tolist(), placed.tolist())),
        "text_hash bigint, part bigint, large_shard int")
    dealt = parted.join(F.broadcast(chosen), ["text_hash", "part"], "left").join(
        small, "text_hash", "left").withColumn("shard", F.coalesce("large_shard", "shard"))

    # Slots: places within runs of rows, after all rows of the runs before.
    runs = max(1, -(-total[2] // SLOT_ROWS))
    dealt = scratch.keep(dealt.select("doc_id", "bytes", "tokens", "text_crc32", "shard", "row", F.pmod(
        F.xxhash64("row"), F.lit(runs)).alias("run")), "dealt")
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("row")) - 1
    return dealt.withColumn("place", place).join(first, ["shard", "run"]).select(
        "doc_id", "bytes", "tokens", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))
