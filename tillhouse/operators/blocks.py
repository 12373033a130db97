"""Tables stored in blocks of ids, so that edits, pages and searches touch few of them.

A table is partitioned by ``block``, the id divided by ``block_ids``.  Beside it lie the number
of rows of each block, which find a page anywhere in the listing, and, for searches, an
inverted table from the short pieces of a text to the ids that hold them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.lineage import materialize
from tillhouse.operators.listings import search_words, table_search
from tillhouse.operators.tables import apply_updates
from tillhouse.sources.monthly import overwrite_partitions
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.tables import table_path

PIECE = 3
"""Letters of the longest pieces in the inverted table."""


def _pieces(text: Column) -> Column:
    """All pieces of up to three letters of a text, in lower case."""
    low = F.lower(text)
    places = F.when(F.length(low) > 0, F.sequence(F.lit(1), F.length(low)))
    return F.array_distinct(F.flatten(F.transform(places, lambda at: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(PIECE), F.length(low) - at + 1)), lambda size: F.substring(low, at, size)))))


def _bucket(piece: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(piece), F.lit(buckets)).cast("int")


class BlockTable:
    """The table ``name`` in ``folder``; ids are its key and are not negative."""

    def __init__(self, spark: SparkSession, folder: str, name: str, block_ids: int = 100_000,
                 searched: tuple[str, ...] = (), buckets: int = 16):
        self._spark = spark
        self.folder = folder
        self.name = name
        self.block_ids = block_ids
        self.searched = searched
        self.buckets = buckets

    def _read(self, suffix: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(table_path(self.folder, f"{self.name}{suffix}"))

    def _write(self, rows: DataFrame) -> None:
        """Replace the blocks that ``rows`` has rows of."""
        rows = materialize(rows)
        overwrite_partitions(rows, table_path(self.folder, self.name), "block")
        sizes = rows.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
        overwrite_partitions(sizes, table_path(self.folder, f"{self.name}_sizes"), "block")
        if self.searched:
            pieces = rows.select("id", "block", F.explode(F.array_distinct(F.flatten(F.array(*[
                F.coalesce(_pieces(F.col(c)), F.array().cast("array<string>")) for c in self.searched])))).alias("piece"))
            pieces = pieces.withColumn("bucket", _bucket(F.col("piece"), self.buckets)).repartition("bucket", "block") \
                .sortWithinPartitions("bucket", "block", "piece")
            pieces.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "bucket", "block").parquet(table_path(self.folder, f"{self.name}_pieces"))

    def load(self, rows: DataFrame) -> None:
        """Store a whole table.  Rows without an id come last in pages."""
        self._write(rows.withColumn("block", F.coalesce(F.floor(F.col("id") / self.block_ids), F.lit(-1)).cast("bigint")))

    def rows(self) -> DataFrame:
        return self._read("", f"{SCHEMAS[self.name].toDDL()}, block BIGINT")

    def rewrite(self, ids: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the blocks that hold any of ``ids`` by what ``change`` makes of their rows.

        Other blocks are neither read nor written.
        """
        blocks = ids.where("id IS NOT NULL").select(
            F.floor(F.col("id") / self.block_ids).cast("bigint").alias("block")).distinct()
        # At most one row for each block of the table's ids, which prunes the scan.
        self._write(change(self.rows().join(F.broadcast(blocks), "block", "left_semi")))

    def update(self, changes: DataFrame, seq: list[str], columns: list[str]) -> None:
        """Overwrite ``columns`` of the rows that ``changes`` names by id, the latest by ``seq`` winning.

        Unknown ids change nothing.
        """
        self.rewrite(changes, lambda rows: apply_updates(rows, changes, ["id"], seq, columns))

    def page(self, page: int = 1, size: int = 10) -> DataFrame:
        """Rows (page − 1) × size + 1 to page × size in descending id order, with ``row_no``.

        Only the blocks that the page lies in are read, however deep it is.
        """
        if page < 1 or size < 1:
            raise ValueError("page and size start at 1")
        skip = (page - 1) * size
        after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = self._read("_sizes", "n BIGINT, block BIGINT").withColumn("until", F.sum("n").over(after))
        held = placed.where((F.col("until") > skip) & (F.col("until") - F.col("n") < skip + size)).select(
            "block", (F.col("until") - F.col("n")).alias("before")).collect()  # the blocks of one page
        if not held:
            return self.rows().limit(0).drop("block").withColumn("row_no", F.lit(0).cast("bigint"))
        before = min(row.before for row in held)
        inside = self.rows().where(F.col("block").isin([row.block for row in held])).drop("block").orderBy(
            F.desc("id")).offset(skip - before).limit(size)
        return inside.withColumn("row_no", F.row_number().over(Window.orderBy(F.desc("id"))).cast("bigint") + skip)

    def search(self, text: str | None) -> DataFrame:
        """The rows of ``table_search``, tested among those that hold every piece of the words."""
        pieces = sorted({word[i:i + PIECE] for word in search_words(text)
                         for i in range(max(1, len(word) - PIECE + 1))})
        rows = self.rows()
        if pieces:
            wanted = F.lit(False)
            for piece in pieces:
                wanted = wanted | ((F.col("bucket") == _bucket(F.lit(piece), self.buckets)) & (F.col("piece") == piece))
            ids = self._read("_pieces", "id BIGINT, piece STRING, bucket INT, block BIGINT").where(wanted).groupBy(
                "block", "id").agg(F.count_distinct("piece").alias("n")).where(F.col("n") == len(pieces))
            blocks = F.broadcast(ids.select("block").distinct())  # at most one row for each block
            rows = rows.join(blocks, "block", "left_semi").join(ids, ["block", "id"], "left_semi")
        return table_search(rows.select(*[f.name for f in SCHEMAS[self.name].fields]), text, list(self.searched))
