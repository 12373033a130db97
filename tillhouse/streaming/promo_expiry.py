"""One expiry alert per promotion whose end has passed, from the stream of its saves.

The first save of a promotion creates it and later ones are edits, ordered by the
time of saving however late they arrive.  A save falls due at its end (or when it
was saved, if that is later) unless another one replaced it by then; the first save
to fall due expires the promotion for good.

The checkpointed state of a promotion is its saves and an event-time timer at its
deadline, which an edit moves.  When the timer fires, no edit can come any more: the
promotion gets its ``promo_due`` alert, and only a mark of it stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from tillhouse.functions.periods import wall_micros, wall_time
from tillhouse.operators.alerts import due_promotion_alerts
from tillhouse.sources.schemas import PROMO_SAVES
from tillhouse.streaming.common import alert_writer, keyed_state, read_batches, run_folder, run_to_end, table_stream

LATENESS = timedelta(days=6)
"""How much later than its time a save may arrive; alerts wait for so long."""
_COLUMNS = ["promo_id", "save_id", "product_id", "end_us", "due_us", "seen_us", "expired"]
_SCHEMA = ("promo_id bigint, save_id bigint, product_id bigint, end_us bigint, due_us bigint, seen_us bigint, "
           "expired boolean")


class PromoExpiry(StatefulProcessor):
    """Deadlines of touched promotions, and each expiry once."""

    def init(self, handle) -> None:
        self._handle = handle
        self._saves = handle.getListState("saves", "saved_us bigint, id bigint, product_id bigint, end_us bigint")
        self._expired = handle.getValueState("expired", "save_id bigint")

    def _due(self) -> tuple[int, tuple]:
        """When the promotion expires, and the save that does it."""
        saves = sorted(tuple(save) for save in self._saves.get())
        for save, later in zip(saves, [*saves[1:], None]):
            due = max(save[0], save[3])
            if later is None or later[0] > due:
                return due, save

    def _row(self, promo_id: int, seen: int | None, expired: bool) -> Row:
        due, (_, save_id, product_id, end) = self._due()
        return Row(*_COLUMNS)(promo_id, save_id, product_id, end, due, seen, expired)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        saves = [(row.saved_us, row.id, row.product_id, row.end_us) for row in rows]
        seen = max(save[0] for save in saves)
        if self._expired.exists():
            yield Row(*_COLUMNS)(key[0], None, None, None, None, seen, False)
            return
        self._saves.appendList(saves)
        for timer in self._handle.listTimers():
            self._handle.deleteTimer(timer)
        row = self._row(key[0], seen, False)
        self._handle.registerTimer(row.due_us // 1000 + 1)
        yield row

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        row = self._row(key[0], None, True)
        self._saves.clear()
        self._expired.update((row.save_id,))
        yield row

    def close(self) -> None:
        pass


def expiry_stream(saves: DataFrame, lateness: timedelta = LATENESS) -> DataFrame:
    """Streaming deadlines (``expired`` false) and expiries of a stream of promotion saves.

    Times are microseconds of the wall clock.  A save without promotion or time is ignored, and
    one without an end falls due when it was saved.
    """
    timed = saves.where("promo_id IS NOT NULL AND saved_at IS NOT NULL").select(
        "promo_id", "id", "product_id", wall_micros("saved_at").alias("saved_us"),
        wall_micros(F.coalesce("end_at", "saved_at")).alias("end_us"))
    marked = timed.withColumn("at", F.timestamp_micros("saved_us")).withWatermark(
        "at", f"{int(lateness.total_seconds())} seconds")
    return marked.groupBy("promo_id").transformWithState(PromoExpiry(), _SCHEMA, "Append", "EventTime")


def run_stream_promo_expiry(spark: SparkSession, folder: str, landing: str | None = None,
                            run: str | None = None, max_files_per_trigger: int | None = None,
                            out: str | None = None, lateness: timedelta = LATENESS) -> DataFrame:
    """Process all available saves and return the promotions expired by the latest of them.

    Expiries that no late save can change are appended to ``notifications`` in ``out`` (the run
    folder if not given), each once.  Giving the same ``run`` folder again goes on from where it
    stopped.
    """
    base = run_folder(spark, "stream_promo_expiry", run)
    saves = table_stream(spark, "promo_saves", folder, landing, max_files_per_trigger, PROMO_SAVES)
    writer = expiry_stream(saves, lateness).writeStream.outputMode("append").foreachBatch(
        alert_writer(f"{base}/deadlines", lambda rows: due_promotion_alerts(_named(rows.where("expired"))),
                     out or base, "promo-expiry"))
    with keyed_state(spark):
        run_to_end(writer, f"{base}/checkpoint")
    written = read_batches(spark, f"{base}/deadlines", _SCHEMA)
    now = written.agg(F.max("seen_us")).scalar()
    latest = written.where("due_us IS NOT NULL").groupBy("promo_id").agg(F.max_by(
        F.struct("save_id", "product_id", "end_us", "due_us"), F.struct("batch_id", "expired")).alias("due"))
    return _named(latest.select("promo_id", "due.*").where(F.col("due_us") <= now))


def _named(rows: DataFrame) -> DataFrame:
    return rows.select("promo_id", "save_id", "product_id", wall_time(F.col("end_us")).alias("end_at"),
                       wall_time(F.col("due_us")).alias("expired_at"))


def stream_promo_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_promo_expiry(spark, folder)


STREAM_PROMO_EXPIRY_SQL = """
WITH s AS (SELECT *, greatest(end_at, saved_at) AS expired_at,
                  lead(saved_at) OVER (PARTITION BY promo_id ORDER BY saved_at, id) AS replaced_at
           FROM promo_saves)
SELECT promo_id, id AS save_id, product_id, end_at, expired_at FROM s
WHERE expired_at <= (SELECT max(saved_at) FROM promo_saves) AND (replaced_at IS NULL OR replaced_at > expired_at)
QUALIFY row_number() OVER (PARTITION BY promo_id ORDER BY saved_at, id) = 1
"""
