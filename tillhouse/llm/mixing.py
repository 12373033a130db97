"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / size of the source`` times,
mostly a fraction.  Pairs of documents pass words between each other at random
until one of them has a whole number of copies; the words of a source stay the
same at each step and every document keeps its expected copies.  Blocks of
documents are rounded apart, each leaves one fractional document at most, and
these meet in ever fewer blocks until one is left for each source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import rank_in_order
from tillhouse.llm.rows import KEYS, key_columns, matched
from tillhouse.llm.scratch import Scratch
from tillhouse.llm.words import word_count

BLOCK_ROWS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` from documents' ``source`` and ``size``.

    Weights repeat over the sources in code point order, NULL last.  Together the targets
    come to ``share`` of all sizes; a target stops at ``most`` times its source's size and
    the rest is shared again.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    ranked = rank_in_order(totals.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", "n_docs", weight.alias("weight"),
                           (F.col("source_size") * float(most)).alias("limit"))
    wanted = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, stopped = 0.0, -1
    while True:
        full = F.col("limit") <= F.col("weight") * per_weight
        n, filled, open_weight = ranked.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("limit"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if n == stopped or not open_weight:
            break
        per_weight, stopped = (wanted - filled) / open_weight, n
    return ranked.select("source", "source_size", "n_docs",
                         F.least("limit", F.col("weight") * per_weight).alias("target"))


def round_pairs(size: np.ndarray, copies: np.ndarray, draws: np.ndarray) -> int:
    """Round ``copies`` in place, keeping ``sum(size * copies)``; the place left fractional, or -1."""
    left = -1
    sizes, values, chances = size.tolist(), copies.tolist(), draws.tolist()
    for i, value in enumerate(values):
        if value == int(value):
            continue
        if left < 0:
            left = i
            continue
        a, b = left, i
        low_a, low_b = int(values[a]), int(values[b])
        part_a, part_b = values[a] - low_a, values[b] - low_b
        up = min((1 - part_a) * sizes[a], part_b * sizes[b])
        down = min(part_a * sizes[a], (1 - part_b) * sizes[b])
        move = up if chances[i] * (up + down) < down else -down
        part_a, part_b = part_a + move / sizes[a], part_b - move / sizes[b]
        ends = [abs(part - round(part)) for part in (part_a, part_b)]
        done = 0 if ends[0] <= ends[1] else 1  # at least one is whole, but for rounding errors
        part_a = float(round(part_a)) if done == 0 or ends[0] < 1e-9 else part_a
        part_b = float(round(part_b)) if done == 1 or ends[1] < 1e-9 else part_b
        values[a], values[b] = low_a + part_a, low_b + part_b
        left = next((k for k in (a, b) if values[k] != int(values[k])), -1)
    copies[:] = values
    return left


def settle_last(size: np.ndarray, copies: np.ndarray, left: int, draw: float) -> None:
    """Round the last fractional document and make up for its words with shorter ones.

    ``size`` falls; other documents change between the same two numbers of copies only.
    """
    low = np.floor(copies[left])
    whole = np.floor(copies[left] + draw)
    owed = (copies[left] - whole) * size[left]
    copies[left] = whole
    step = 1 if owed > 0 else -1
    for i in np.flatnonzero((copies == (low if owed > 0 else low + 1)) & (size > 0)):
        if i != left and size[i] <= abs(owed):
            copies[i] += step
            owed -= step * size[i]


def _round_block(seed: int, last: bool):
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        # Largest first: the document left fractional at the end is then a short one.
        rows = rows.sort_values(["size", "place", *KEYS], ascending=[False, True, True, True], kind="stable")
        draw = np.random.default_rng([seed, len(rows), int(rows["place"].iloc[0]) & (2**63 - 1)])
        copies, draws = rows["copies"].to_numpy(copy=True), draw.random(len(rows))
        free = rows["size"].to_numpy() == 0  # copies without words cannot pass any on
        copies[free] = np.floor(copies[free] + draws[free])
        left = round_pairs(rows["size"].to_numpy(), copies, draws)
        if last and left >= 0:
            settle_last(rows["size"].to_numpy(), copies, left, draws[left])
        return rows.assign(copies=copies)
    return work


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                most_copies: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words; NULL text: 0), ``source_size``, ``target`` (words of
    its source in the mix) and ``copies`` for every row of ``docs``, repeated rows too.  The
    words taken from a source differ from its target by one document at most, no document is
    taken more than ``most_copies`` times, and equal tables give equal mixes.
    """
    scratch = Scratch(docs.sparkSession, "mix")

    sizes = scratch.keep(docs.select(
        "doc_id", "source", *key_columns(), word_count(F.col("text")).alias("size")), "sizes")
    targets = scratch.keep(source_targets(sizes, weights, share, float(most_copies)), "targets")
    expected = F.when(F.col("source_size") > 0, F.least(
        F.col("target") / F.col("source_size"), F.lit(float(most_copies)))).otherwise(F.lit(0.0))
    near = F.round(expected)
    expected = F.when(F.abs(expected - near) < 1e-12, near).otherwise(expected)
    blocks = F.ceil(F.col("n_docs") / BLOCK_ROWS)
    place = F.xxhash64(*KEYS, F.lit(seed))
    n_blocks = targets.agg(F.max(blocks)).first()[0] or 1
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", *KEYS, place.alias("place"), "size", expected.alias("copies"),
        F.xxhash64(sizes["source"]).alias("source_key"), F.pmod(place, blocks).alias("block"), "source_size", "target")
    settled, level = [], 0
    while True:
        last = n_blocks <= 1
        done = scratch.keep(rows.groupBy("source_key", "block").applyInPandas(
            _round_block(seed + level, last), rows.schema), f"rounded{level}")
        whole = F.col("copies") == F.floor("copies")
        settled.append(done if last else done.where(whole))
        if last:
            break
        rows = done.where(~whole).withColumn("block", F.floor(F.col("block") / BLOCK_ROWS))
        n_blocks, level = -(-n_blocks // BLOCK_ROWS), level + 1
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.withColumn("copies", F.col("copies").cast("bigint"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it."""
    copies = mix_sources(docs, **options).groupBy(*KEYS).agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    return matched(docs, copies, "inner").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
