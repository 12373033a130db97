"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.scratch import Scratch


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links from neighbours of each node to the least node among it and them.

    ``larger_only`` moves neighbours above the node, otherwise those below and the node itself.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = links.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``component``, its least connected node, for every node of ``links``.

    ``links`` has the ids ``a`` and ``b``, in any order.  Links are moved towards the least
    node, from both sides in turn, until each component is a star around it.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before, turn, last = None, 0, None
    while True:
        table = f"{name}{turn}"
        links = scratch.keep(_to_least(_to_least(links, True), False), table)
        now = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if last:
            scratch.drop(last)
        if now == before:
            centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
        before, turn, last = now, turn + 1, table
