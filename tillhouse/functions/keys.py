"""Key assignment: dense ranks in a total order without a single-task sort.

A global ``row_number()`` over an unpartitioned window sends every row to one
task.  ``rank_in_order`` instead range-partitions the rows on the full order
(Spark samples the order columns, so even one hot timestamp is split by the
columns after it), sorts inside each partition and numbers rows locally.
That numbered set is checkpointed, so the per-partition counts and the rows
come from the same materialisation; each partition's offset is the running
sum of the counts of the partitions before it, a table with one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.lineage import materialize

_PARTITION_SHIFT = 33


def rank_in_order(df: DataFrame, order_cols: list[str], out: str = "rank") -> DataFrame:
    """Add ``out`` = 1-based position of each row in ascending ``order_cols`` order.

    ``order_cols`` must identify rows uniquely (end it in a key) so the rank is
    deterministic.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(df.repartitionByRange(parts, *order_cols)
                          .sortWithinPartitions(*order_cols)
                          .withColumn("_mid", F.monotonically_increasing_id()))
    pid = F.shiftrightunsigned(F.col("_mid"), _PARTITION_SHIFT)
    tagged = ordered.withColumn("_pid", pid).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _PARTITION_SHIFT))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (tagged.join(offsets, "_pid")
            .withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_mid", "_pid", "_local", "_offset"))


def next_ids(df: DataFrame, existing: DataFrame, order_cols: list[str], out: str = "id",
             existing_key: str = "id") -> DataFrame:
    """Give each row of ``df`` the id ``max(existing.id) + rank`` in ``order_cols`` order.

    The largest existing id is a scalar subquery, evaluated once.
    """
    base = existing.select(F.coalesce(F.max(existing_key), F.lit(0)).cast("bigint")).scalar()
    ranked = rank_in_order(df, order_cols, "_rank")
    return ranked.withColumn(out, base + F.col("_rank")).drop("_rank")


def constant_rows(spark, names: list[str], rows: list[tuple]) -> DataFrame:
    """A small fixed table built on the JVM (no Python-side data), e.g. the three periods."""
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def empty_like(spark, schema) -> DataFrame:
    """An empty DataFrame with ``schema`` (a StructType), built without Python-side rows."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
