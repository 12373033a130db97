"""Stream sources, run folders and the batch-keyed sink shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import empty_like
from tillhouse.session import shared_work_dir
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.tables import write_batch


def table_stream(spark: SparkSession, table: str, folder: str | None = None,
                 landing: str | None = None, max_files_per_trigger: int | None = None,
                 schema=None) -> DataFrame:
    """A stream of a table's rows.

    ``landing`` is a folder that files of the table keep arriving in; without
    it ``<folder>/<table>.parquet`` is streamed, be it one file or a folder of part files.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if landing:
        return reader.parquet(landing)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def run_folder(spark: SparkSession, job: str, given: str | None = None) -> str:
    """A fresh folder for one run's checkpoint and sink under the shared work folder."""
    if given:
        return given.rstrip("/")
    return f"{shared_work_dir(spark)}/tillhouse/{job}/{uuid.uuid4().hex}"


def batch_writer(path: str, partition_by: list[str] | None = None):
    """A foreachBatch function writing each micro-batch to ``path/batch_id=N``.

    A retried batch overwrites its own folder, so the sink is exactly-once.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows written by :func:`batch_writer`, with their ``batch_id``."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch_id=*") \
            .withColumn("batch_id", F.col("batch_id").cast("bigint"))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        from pyspark.sql.types import _parse_datatype_string
        struct = _parse_datatype_string(schema) if isinstance(schema, str) else schema
        return empty_like(spark, struct).withColumn("batch_id", F.lit(None).cast("bigint"))


def run_to_end(writer, checkpoint: str) -> None:
    """Start ``writer`` with an availableNow trigger and wait until the input is used up."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which state with timers and maps needs."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def alert_writer(path: str, alerts_of, folder: str, job: str):
    """A foreachBatch function that writes a micro-batch to ``path`` and appends its alerts.

    ``alerts_of`` turns the written rows into alert rows, which become the partition of this job
    and micro-batch in ``<folder>/notifications.parquet``.  A retried batch overwrites both, so each
    alert is there once.
    """
    keep = batch_writer(path)

    def write(df: DataFrame, batch_id: int) -> None:
        keep(df, batch_id)
        written = df.sparkSession.read.schema(df.schema).parquet(f"{path}/batch_id={batch_id}")
        write_batch(alerts_of(written), folder, "notifications", f"{job}-{batch_id}")
    return write
