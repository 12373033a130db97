"""Typed readers and writers for the shop tables.

A table named ``t`` lives at ``<folder>/t.parquet`` (a file or a folder of part
files).  Readers always apply the declared schema, so jobs never depend on
schema inference, and ``load_tables`` refuses files whose columns or types
differ from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.sources.schemas import SCHEMAS, SHOP_TABLES


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{table}.{fmt}"


def typed_scan(spark: SparkSession, table: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Read ``table`` from ``location`` (a folder of tables) under its declared schema."""
    schema = SCHEMAS[table]
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(table_path(location, table, fmt))


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    return found.simpleString() == declared.simpleString()


def schema_mismatches(found: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences between a file schema and the declared one."""
    problems = []
    found_cols = [(f.name, f.dataType) for f in found.fields]
    declared_cols = [(f.name, f.dataType) for f in declared.fields]
    if [n for n, _ in found_cols] != [n for n, _ in declared_cols]:
        problems.append(
            f"columns {[n for n, _ in found_cols]} != declared {[n for n, _ in declared_cols]}")
    for (name, ftype), (dname, dtype) in zip(found_cols, declared_cols):
        if name == dname and not _same_type(ftype, dtype):
            problems.append(f"{name}: {ftype.simpleString()} != declared {dtype.simpleString()}")
    return problems


class SchemaMismatchError(ValueError):
    """Raised when one or more table files do not match their declared schema."""


def load_tables(spark: SparkSession, folder: str, tables: tuple[str, ...] = SHOP_TABLES,
                fmt: str = "parquet", register: bool = True,
                fail_on_mismatch: bool = False) -> DataFrame:
    """Check every table file against its declared schema and register it.

    Returns one row per table: ``table_name``, ``row_count`` (all rows read,
    repeated ones included; NULL for a refused table) and ``conforms``.  The
    schema check reads file footers only; the counts are one lazy aggregate per
    table, so they run on the executors when the report is evaluated.
    Conforming tables are registered as temporary views under their names.
    With ``fail_on_mismatch`` the run stops with an error that lists every
    non-conforming table.
    """
    parts = []
    refused = {}
    for name in tables:
        path = table_path(folder, name, fmt)
        found = spark.read.format(fmt).load(path).schema
        problems = schema_mismatches(found, SCHEMAS[name])
        if problems:
            refused[name] = problems
            parts.append(spark.range(1).select(
                F.lit(name).alias("table_name"),
                F.lit(None).cast("bigint").alias("row_count"),
                F.lit(False).alias("conforms")))
            continue
        df = typed_scan(spark, name, folder, fmt)
        if register:
            df.createOrReplaceTempView(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(True).alias("conforms")))
    if refused and fail_on_mismatch:
        detail = "; ".join(f"{t}: {', '.join(p)}" for t, p in refused.items())
        raise SchemaMismatchError(f"tables not matching their declared schema: {detail}")
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def write_table(df: DataFrame, folder: str, table: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as ``<folder>/<table>.parquet`` and return the path."""
    path = table_path(folder, table)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_batch(df: DataFrame, folder: str, table: str, batch: str) -> str:
    """Add ``df`` to ``<folder>/<table>.parquet`` as the partition ``batch=<batch>``.

    Only that partition is replaced, so re-running the job that produced the
    batch (after a failure part-way, say) rewrites its own rows instead of
    adding them twice, and other batches stay as they are.
    """
    path = table_path(folder, table)
    (df.withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))
    return path


def read_if_written(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """A table that an earlier run may have left in ``folder``, or None."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, table))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.parquet(table_path(folder, table))
    return None


class ShopTables:
    """Lazy, cached access to the shop tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = typed_scan(self.spark, name, self.folder, self.fmt)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def jdbc_options(table: str, url: str, user: str | None = None, password: str | None = None,
                 id_bounds: tuple[int, int] | None = None, num_partitions: int | None = None,
                 fetch_size: int = 10_000) -> dict[str, str]:
    """Reader options for a shop table in a live database.

    With ``id_bounds`` and ``num_partitions`` the read is split into id ranges
    read in parallel (every table is keyed by ``id``), instead of one
    connection pulling the whole table.
    """
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if id_bounds is not None and num_partitions:
        opts.update({"partitionColumn": "id", "lowerBound": str(id_bounds[0]),
                     "upperBound": str(id_bounds[1]), "numPartitions": str(num_partitions)})
    return opts


def jdbc_scan(spark: SparkSession, table: str, url: str, **options) -> DataFrame:
    """Read ``table`` from a database over JDBC and cast it to its declared schema.

    The database's own column types (numeric, varchar, timestamp) are cast to
    the declared ones, so jobs see the same schema as from Parquet; columns the
    shop does not declare are dropped.
    """
    raw = spark.read.format("jdbc").options(**jdbc_options(table, url, **options)).load()
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])
