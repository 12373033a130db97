"""Sales and expenses stored by calendar month, so reports read only the months they cover.

``checkouts``, ``checkout_lines`` and ``expenses`` are partitioned by ``month`` (202506 for June
2025) and by the ``batch`` that brought the rows.  Lines have no date of their own and
take the month of their sale.  Month 0 holds sales without a time and lines whose sale
came in another batch; it stays small when tills send sales whole, and is always read
along with the other months of lines.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.tables import table_path

STRAY = 0
FACTS = ("checkouts", "checkout_lines", "expenses")


def month_of(ts: str | Column) -> Column:
    """The number of a time's or date's month; 0 for NULL."""
    return F.coalesce(F.year(ts) * 100 + F.month(ts), F.lit(STRAY))


def months_between(start: datetime, end: datetime) -> tuple[int, int]:
    """First and last month of ``[start, end)``."""
    last = end - timedelta(microseconds=1)
    return start.year * 100 + start.month, last.year * 100 + last.month


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; others stay as they are.

    Partitions are written by several tasks when they are large, by one when they are small.
    """
    df.hint("rebalance", *columns).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


class MonthlySales:
    """The stored facts of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def load(self, batch: str, checkouts: DataFrame, checkout_lines: DataFrame, expenses: DataFrame) -> None:
        """Add the rows of a batch.  Loading it again replaces them."""
        heads = checkouts.withColumn("month", month_of("created_at"))
        # An id that repeats gives its lines one month, that of its earliest time.
        months = heads.where("id IS NOT NULL AND month > 0").groupBy(F.col("id").alias("sale_id")).agg(
            F.count_distinct("month").alias("n"), F.min("month").alias("month"))
        lines = checkout_lines.join(months, "sale_id", "left").withColumn(
            "month", F.when(F.col("n") == 1, F.col("month")).otherwise(STRAY))
        rows = {"checkouts": heads, "checkout_lines": lines,
                "expenses": expenses.withColumn("month", month_of("created_at"))}
        for table in FACTS:
            columns = [f.name for f in SCHEMAS[table].fields]
            overwrite_partitions(rows[table].select(*columns, "month", F.lit(batch).alias("batch")),
                                 table_path(self.folder, table), "month", "batch")

    def table(self, name: str) -> DataFrame:
        """All rows of a fact table, with ``month`` and ``batch``."""
        schema = f"{SCHEMAS[name].toDDL()}, month INT, batch STRING"
        return self._spark.read.schema(schema).parquet(table_path(self.folder, name))

    def within(self, name: str, start: datetime, end: datetime) -> DataFrame:
        """The partitions that can hold rows of ``[start, end)``."""
        first, last = months_between(start, end)
        wanted = F.col("month").between(first, last)
        return self.table(name).where(wanted | (F.col("month") == STRAY) if name == "checkout_lines" else wanted)

    def lines_of(self, checkouts: DataFrame) -> DataFrame:
        """The lines in the months of ``checkouts``, whichever way those were chosen.

        The months, at most one row for each month stored, are found first and then prune the
        scan of the lines.
        """
        stray = self._spark.range(1).select(F.lit(STRAY).alias("month"))
        months = checkouts.select("month").unionByName(stray).distinct()
        return self.table("checkout_lines").join(F.broadcast(months), "month", "left_semi")
