"""Every low-stock threshold crossing over a stream of stock movements.

Movements (deliveries, reversals, sales) may arrive in any order.  The state keeps those
that the watermark has not passed; an event-time timer then applies them in the order of
(ts, kind, source_id) to their product's balance and latch, which are all that stays.
Waiting movements are kept in blocks by span of time, and applied one span after the other,
so that memory is bounded by a span's movements however long a history arrives at once.
A crossing is thus final when it is found, and is appended once as an alert.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from tillhouse.functions.lineage import materialize
from tillhouse.functions.periods import wall_micros, wall_time
from tillhouse.operators import inventory
from tillhouse.operators.alerts import crossing_alerts
from tillhouse.plans.stock import STOCK_CROSSINGS_SQL
from tillhouse.sources import ShopTables
from tillhouse.streaming.common import alert_writer, keyed_state, read_batches, run_folder, run_to_end, table_stream

MOVEMENT_SCHEMA = "product_id bigint, ts timestamp_ntz, kind string, source_id bigint, delta bigint"
DEFAULT_BUCKETS = 256
LATENESS = timedelta(days=1)
"""How much later than others a movement may arrive; alerts wait for so long."""
SPAN_US = 16 * 86_400_000_000
"""The span of time whose waiting movements are kept, read and sorted together, in microseconds."""
BLOCK_ROWS = 20_000
"""How many arriving movements are taken into memory at once."""
_COLUMNS = ["product_id", "ts_us", "kind", "source_id", "balance", "low"]
_SCHEMA = "product_id bigint, ts_us bigint, kind string, source_id bigint, balance bigint, low boolean"
_MOVE = ("product_id bigint, ts_us bigint, kind string, source_id bigint, delta bigint, opening bigint, latch boolean, "
         "threshold int")
_MOVE_COLUMNS = [column.split()[0] for column in _MOVE.split(", ")]
_BLOCK = ", ".join("{} array<{}>".format(*column.split()) for column in _MOVE.split(", "))
_STOCK = "balance bigint, low boolean, threshold int"


class StockLatch(StatefulProcessor):
    """Applies a bucket's movements in order once no earlier one can come."""

    def init(self, handle) -> None:
        self._handle = handle
        self._waiting = handle.getMapState("waiting", "span bigint, block bigint", _BLOCK)
        self._stock = handle.getMapState("stock", "product_id bigint", _STOCK)
        self._timer = handle.getValueState("timer", "at_ms bigint")
        self._blocks = handle.getValueState("blocks", "written bigint")

    def _wake(self, earliest_us: int) -> None:
        """Keep one timer, at the earliest waiting movement."""
        wanted = -(-earliest_us // 1000)
        at = self._timer.get()
        if at is None or wanted < at[0]:
            if at:
                self._handle.deleteTimer(at[0])
            self._handle.registerTimer(wanted)
            self._timer.update((wanted,))

    def _keep(self, span: int, block: int, moves: list[tuple]) -> None:
        self._waiting.updateValue((span, block), tuple(map(list, zip(*moves))))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        written = self._blocks.get()
        block, earliest = written[0] if written else 0, []
        arriving = (tuple(row[column] for column in _MOVE_COLUMNS) for row in rows)
        while moves := list(islice(arriving, BLOCK_ROWS)):
            spans = defaultdict(list)
            for move in moves:
                spans[move[1] // SPAN_US].append(move)
            for span, found in spans.items():
                self._keep(span, block, found)
            block += 1
            earliest.append(min(move[1] for move in moves))
        self._blocks.update((block,))
        self._wake(min(earliest))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        self._timer.clear()
        spans, stock = defaultdict(list), {}
        for span, block in self._waiting.keys():
            spans[span].append(block)
        for span in sorted(spans):
            ready, left = [], []
            for block in spans[span]:
                for move in zip(*self._waiting.getValue((span, block))):
                    (ready if move[1] <= passed else left).append(move)
            yield from self._apply(ready, stock)
            if ready:
                for block in spans[span]:
                    self._waiting.removeKey((span, block))
                if left:
                    self._keep(span, spans[span][0], left)
            if left:
                self._wake(min(move[1] for move in left))
                break
        for product_id, state in stock.items():
            self._stock.updateValue((product_id,), state)

    def _apply(self, moves: list[tuple], stock: dict[int, tuple]) -> Iterator[Row]:
        """The crossings along ``moves``; ``stock`` holds the balances and latches read so far."""
        moves.sort(key=lambda move: move[:4])
        for product_id, ts, kind, source_id, delta, opening, latch, threshold in moves:
            balance, low, _ = stock.get(product_id) or self._stock.getValue((product_id,)) or (opening, latch, None)
            balance += delta
            if threshold is not None and (balance <= threshold) != low:
                low = not low
                yield Row(*_COLUMNS)(product_id, ts, kind, source_id, balance, low)
            stock[product_id] = balance, low, threshold

    def close(self) -> None:
        pass


def crossings_stream(movements: DataFrame, products: DataFrame, lateness: timedelta = LATENESS,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Streaming threshold crossings of a movement stream; times are wall-clock microseconds.

    Products share a state key by a hash bucket of their id; ``buckets`` must stay the same in a run.

    Movements of products that the catalogue lacks, or without a time or amount, are ignored.
    """
    info = inventory.opening_stock(products).toDF("product_id", "opening", "threshold", "latch")
    timed = movements.where("ts IS NOT NULL AND delta IS NOT NULL").withColumn("ts_us", wall_micros("ts")).drop("ts")
    marked = timed.withColumn("at", F.timestamp_micros("ts_us")).withWatermark(
        "at", f"{int(lateness.total_seconds())} seconds").join(info, "product_id")
    keyed = marked.withColumn("bucket", F.pmod(F.xxhash64("product_id"), F.lit(buckets)))
    return keyed.groupBy("bucket").transformWithState(StockLatch(), _SCHEMA, "Append", "EventTime")


def _named(crossings: DataFrame) -> DataFrame:
    return crossings.select("product_id", wall_time(F.col("ts_us")).alias("ts"), "kind", "source_id", "balance",
                            F.when(F.col("low"), "turned_low").otherwise("recovered").alias("transition"))


def waiting_crossings(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The crossings among movements that still wait for late ones, from the stream's state."""
    state = spark.read.format("statestore").option("path", checkpoint)
    blocks = state.option("stateVarName", "waiting").option("flattenCollectionTypes", True).load()
    moves = blocks.select(F.inline(F.arrays_zip(*[F.col(f"user_map_value.{column}") for column in _MOVE_COLUMNS]))).toDF(
        *_MOVE_COLUMNS)
    stock = state.option("stateVarName", "stock").option("flattenCollectionTypes", True).load().select(
        "user_map_key.product_id", F.struct("user_map_value.balance", "user_map_value.low").alias("stock"))
    first = moves.groupBy("product_id").agg(F.first("opening").alias("opening"), F.first("latch").alias("latch"),
                                            F.max_by("threshold", "ts_us").alias("threshold"))
    opening = first.join(stock, "product_id", "left").select(
        "product_id", F.coalesce("stock.balance", "opening").alias("_open"), "threshold",
        F.coalesce("stock.low", "latch").alias("_latch0"))
    return inventory.crossings_of(
        moves.select("product_id", wall_time(F.col("ts_us")).alias("ts"), "kind", "source_id", "delta"), opening)


def stage_movements(spark: SparkSession, folder: str, landing: str, slices: int = 4) -> str:
    """Write the ledger movements of the folder's tables into ``landing``, oldest first.

    The history is cut into ``slices`` spans of time that are written one after the other, each with
    a product's movements in one file.  Streams read files by age, so a product's movements
    arrive in ledger order however few files a trigger takes.
    """
    t = ShopTables(spark, folder)
    moves = materialize(inventory.movements(t.products, t.purchases, t.checkouts, t.checkout_lines).withColumn(
        "_at", F.unix_micros(F.col("ts").cast("timestamp"))))
    shares = [i / slices for i in range(1, slices)]
    cuts = sorted(set(moves.approxQuantile("_at", shares, 0.01))) if shares else []
    for low, high in zip([None, *cuts], [*cuts, None]):
        span = moves
        if low is not None:
            span = span.filter(F.col("_at") > low)
        if high is not None:
            span = span.filter(F.col("_at") <= high)
        span.drop("_at").repartition("product_id").write.mode("append").parquet(landing)
    return landing


def run_stream_stock_alerts(spark: SparkSession, folder: str, landing: str | None = None,
                            run: str | None = None, max_files_per_trigger: int | None = None,
                            out: str | None = None, lateness: timedelta = LATENESS) -> DataFrame:
    """All crossings of the movements that have come to ``landing`` (staged from the folder's
    tables when not given) in this ``run``.

    Crossings that no late movement can change are appended to ``notifications`` in ``out`` (the
    run folder if not given), each once.
    """
    base = run_folder(spark, "stream_stock_alerts", run)
    if landing is None:
        landing = stage_movements(spark, folder, f"{base}/movements")
    moves = table_stream(spark, "movements", landing=landing,
                         max_files_per_trigger=max_files_per_trigger, schema=MOVEMENT_SCHEMA)
    crossings = crossings_stream(moves, ShopTables(spark, folder).products, lateness)
    writer = crossings.writeStream.outputMode("append").foreachBatch(
        alert_writer(f"{base}/crossings", lambda rows: crossing_alerts(_named(rows)), out or base, "stock-alerts"))
    with keyed_state(spark):
        run_to_end(writer, f"{base}/checkpoint")
    found = _named(read_batches(spark, f"{base}/crossings", _SCHEMA))
    return found.unionByName(waiting_crossings(spark, f"{base}/checkpoint"))


def stream_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_stock_alerts(spark, folder)


# Checking SQL: the final crossings equal the batch crossings along the ledger.
STREAM_STOCK_ALERTS_SQL = STOCK_CROSSINGS_SQL
