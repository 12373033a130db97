"""Intermediate tables in the folder that all executors share.

An operator that reads an intermediate result several times writes it once as
Parquet below ``spark.checkpoint.dir``: every later step then re-reads the same
rows, also after executors are lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import shared_work_dir


class Scratch:
    """Tables of one run of an operator, in a new folder of its own."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.folder = f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def keep(self, df: DataFrame, table: str) -> DataFrame:
        """``df`` written as a table and read back."""
        if table in self._written:
            raise ValueError(f"{table} is already written")
        path = f"{self.folder}/{table}"
        df.write.parquet(path)
        self._written.add(table)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *tables: str) -> None:
        """Delete tables that this run wrote and no longer reads."""
        for table in tables:
            self._written.remove(table)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{table}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
