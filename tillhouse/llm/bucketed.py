"""Persistent tables that later batches join without moving them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def bucketed_table(spark: SparkSession, folder: str, columns: str, key: str, buckets: int) -> Iterator[str]:
    """The name of a table over the Parquet files of ``folder``, bucketed and sorted by ``key``.

    The name is only valid inside the context; the files stay.  Every use of a folder must name
    the same ``buckets``.
    """
    table = f"bucketed_{uuid.uuid4().hex}"
    spark.sql(f"""CREATE TABLE {table} ({columns}) USING parquet
        CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(buckets)} BUCKETS LOCATION '{folder}'""")
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")  # a table with a location leaves its files


def with_stored(batch: DataFrame, table: str, key: str, buckets: int) -> DataFrame:
    """``batch`` (one row for each ``key``) with what a bucketed table has for it.

    Only the batch is shuffled.
    """
    stored = batch.sparkSession.table(table)
    return batch.repartition(buckets, key).join(stored.hint("merge"), key, "left")
