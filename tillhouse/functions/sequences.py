"""Running sums per key without putting a whole key in one task.

A window ``partitionBy(key).orderBy(order)`` gives each key to a single task,
so one hot key (a best-selling product, a till cart that never closes) would
become one straggler holding a third of the data.  ``chunked_running_sum``
splits each key's order into chunks (a column that never decreases along the
order, such as the hour of a timestamp or ``seq div 1024``):

1. within each (key, chunk) a window computes the running sum; these windows
   are bounded by the chunk size and spread over all tasks;
2. per (key, chunk) totals, one row per chunk, get a running offset by a
   window over chunks only;
3. the offset is joined back on (key, chunk) and added.

All three steps are ordinary shuffles and joins that adaptive execution can
split when skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunked_running_sum(df: DataFrame, keys: list[str], order: list[str | Column], value: Column,
                        chunk: Column, out: str) -> DataFrame:
    """Add ``out`` = Σ ``value`` over rows of the same ``keys`` up to and including this
    row in ``order``.  ``chunk`` must be non-decreasing along ``order`` within a key,
    and ``order`` must be a total order within a key."""
    return chunked_running_sums(df, keys, order, {out: value}, chunk)


def chunked_running_sums(df: DataFrame, keys: list[str], order: list[str | Column],
                         values: dict[str, Column], chunk: Column) -> DataFrame:
    """Several running sums in one pass: ``values`` maps each output name to its column."""
    names = list(values)
    tagged = df.withColumn("_chunk", chunk)
    for i, name in enumerate(names):
        tagged = tagged.withColumn(f"_v{i}", values[name])
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = tagged
    for i in range(len(names)):
        local = local.withColumn(f"_l{i}", F.sum(f"_v{i}").over(inner))
    totals = tagged.groupBy(*keys, "_chunk").agg(*[F.sum(f"_v{i}").alias(f"_t{i}")
                                                   for i in range(len(names))])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_chunk", *[
        F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0)).alias(f"_o{i}")
        for i in range(len(names))])
    out = local.join(offsets, [*keys, "_chunk"])
    for i, name in enumerate(names):
        out = out.withColumn(name, F.col(f"_o{i}") + F.col(f"_l{i}"))
    return out.drop("_chunk", *[f"_{p}{i}" for p in "vlo" for i in range(len(names))])
