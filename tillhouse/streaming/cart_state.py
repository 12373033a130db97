"""Current contents of every live till cart from the event stream.

The state of each cart is an entry of its own in a keyed map, so a micro-batch reads and
writes the carts that it names and no others.  It holds the cart's events from the last
reset on (earlier ones cannot change the cart), keyed by seq, so copies and late events
land in their place whatever their arrival.  No watermark drops late rows.  Carts share a
state key by a hash bucket of their id, which keeps the Python calls per micro-batch at
the number of busy buckets.

After each micro-batch every touched cart's events are written out as a *snapshot*.  A cart idle
for longer than ``ttl``, measured against its bucket's newest event, is written out a last time as
*parked* and leaves the state, so the state holds live carts only; a second map lists carts
by the hour of their last event, which finds the idle ones.  If a parked cart is used again, a new
state starts from the new events alone.  The reader takes the newest snapshot and the parked ones of
each cart, and replays their events together: merging them is safe because an event is
identified by its seq.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from tillhouse.functions.periods import wall_micros, wall_time
from tillhouse.operators import carts
from tillhouse.sources import ShopTables
from tillhouse.streaming.common import keyed_state, run_folder, run_to_end, table_stream

SNAPSHOT_SCHEMA = ("bucket bigint, version bigint, cart_id bigint, last_ts timestamp_ntz, parked boolean, "
                   "events array<string>")
EVENT_TYPE = "seq bigint, op string, target_seq bigint, user_id bigint, ts timestamp_ntz, product_id bigint, " \
             "quantity int, apply_to string"
DEFAULT_BUCKETS = 256


HOUR_US = 3_600_000_000
_WRITTEN = "bucket bigint, version bigint, cart_id bigint, last_us bigint, parked boolean, events array<string>"
_CART = "last_us bigint, reset bigint, seqs array<bigint>, events array<string>"


class LiveCarts(StatefulProcessor):
    """Snapshots of a bucket's touched carts and of those that have been idle for ``ttl``."""

    def __init__(self, ttl: timedelta):
        self._ttl_us = ttl // timedelta(microseconds=1)

    def init(self, handle) -> None:
        self._bucket = handle.getValueState("bucket", "version bigint, newest_us bigint")
        self._carts = handle.getMapState("carts", "cart_id bigint", _CART)
        self._hours = handle.getMapState("hours", "hour bigint", "cart_ids array<bigint>")

    def _merged(self, cart: tuple | None, rows: list) -> tuple:
        """A cart's state with new events; those before its last reset are left out."""
        last, reset, seqs, events = cart or (0, 0, [], [])
        known = dict(zip(seqs, events))
        known.update((row.seq, row.event) for row in rows)
        last = max(last, *(row.ts_us for row in rows))
        reset = max(reset, *(row.seq if row.reset else 0 for row in rows))
        seqs = sorted(seq for seq in known if seq >= reset)
        return last, reset, seqs, [known[seq] for seq in seqs]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = self._bucket.exists()
        version, newest = self._bucket.get() if known else (0, 0)
        named, hours = defaultdict(list), defaultdict(list)
        for row in rows:
            named[row.cart_id].append(row)
            newest = max(newest, row.ts_us)
        version += 1
        self._bucket.update((version, newest))
        for cart_id, events in named.items():
            before = self._carts.getValue((cart_id,)) if known else None
            cart = self._merged(before, events)
            yield self._snapshot(key[0], version, cart_id, cart, False)
            if self._idle(cart[0] // HOUR_US, newest):
                yield self._snapshot(key[0], version, cart_id, cart, True)
                if before:
                    self._carts.removeKey((cart_id,))
            else:
                self._carts.updateValue((cart_id,), cart)
                hours[cart[0] // HOUR_US].append(cart_id)
        for hour, cart_ids in hours.items():
            listed = self._hours.getValue((hour,)) if known else None
            self._hours.updateValue((hour,), (sorted({*cart_ids, *(listed[0] if listed else ())}),))
        for hour in [hour for hour, in self._hours.keys() if self._idle(hour, newest)] if known else ():
            for cart_id in self._hours.getValue((hour,))[0]:
                cart = self._carts.getValue((cart_id,))
                # A cart used since then is listed again under a later hour.
                if cart and cart[0] // HOUR_US == hour:
                    self._carts.removeKey((cart_id,))
                    yield self._snapshot(key[0], version, cart_id, cart, True)
            self._hours.removeKey((hour,))

    def _idle(self, hour: int, newest: int) -> bool:
        return (hour + 1) * HOUR_US + self._ttl_us < newest

    def _snapshot(self, bucket: int, version: int, cart_id: int, cart: tuple, parked: bool) -> Row:
        return Row("bucket", "version", "cart_id", "last_us", "parked", "events")(
            bucket, version, cart_id, cart[0], parked, list(cart[3]))

    def close(self) -> None:
        pass


def cart_snapshots(events: DataFrame, ttl: timedelta, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Streaming snapshots of each touched or parked cart after every micro-batch.

    ``buckets`` may change between runs: snapshots of both groupings are merged when read.
    """
    keyed = events.select(
        F.pmod(F.xxhash64("cart_id"), F.lit(buckets)).alias("bucket"), "cart_id", "seq", wall_micros("ts").alias("ts_us"),
        F.coalesce(F.col("op").isin(*carts.RESETS), F.lit(False)).alias("reset"),
        F.to_json(F.struct("seq", "op", "target_seq", "user_id", "ts", "product_id", "quantity", "apply_to"))
        .alias("event"))
    written = keyed.groupBy("bucket").transformWithState(LiveCarts(ttl), _WRITTEN, "Append", "None")
    return written.select("bucket", "version", "cart_id", wall_time(F.col("last_us")).alias("last_ts"), "parked", "events")


def live_carts(snapshots: DataFrame, products: DataFrame, ttl: timedelta) -> DataFrame:
    """cart_id, line_count, subtotal, names of carts used within ``ttl`` of the newest event."""
    newest = snapshots.agg(F.max("last_ts")).scalar()
    alive = snapshots.groupBy("cart_id").agg(F.max("last_ts").alias("last")).filter(
        F.col("last") >= newest - F.lit(ttl)).select("cart_id")
    kept = snapshots.join(alive, "cart_id", "left_semi")
    latest = kept.filter(~F.col("parked")).groupBy("cart_id", "bucket").agg(
        F.max_by("events", "version").alias("events"))
    pieces = latest.select("cart_id", "events").unionByName(kept.filter("parked").select("cart_id", "events"))
    events = pieces.select("cart_id", F.explode("events").alias("event")).select(
        "cart_id", F.from_json("event", EVENT_TYPE).alias("e")).select("cart_id", "e.*")
    return carts.cart_totals(carts.replay_carts(events), products)


def run_stream_cart_state(spark: SparkSession, folder: str, landing: str | None = None,
                          run: str | None = None, ttl: timedelta = timedelta(days=1),
                          max_files_per_trigger: int | None = None,
                          buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Replay all available cart events and return the live carts."""
    base = run_folder(spark, "stream_cart_state", run)
    events = table_stream(spark, "cart_events", folder, landing, max_files_per_trigger)
    writer = cart_snapshots(events, ttl, buckets).writeStream.outputMode("append").format("parquet").option(
        "path", f"{base}/snapshots")
    with keyed_state(spark):
        run_to_end(writer, f"{base}/checkpoint")
    snapshots = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{base}/snapshots")
    return live_carts(snapshots, ShopTables(spark, folder).products, ttl)


def stream_cart_state(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_cart_state(spark, folder)


def _live_sql() -> str:
    from tillhouse.plans.till import CART_TOTALS_SQL
    return f"""
WITH ct AS ({CART_TOTALS_SQL}),
seen AS (SELECT cart_id, MAX(ts) AS last FROM cart_events GROUP BY 1)
SELECT ct.* FROM ct JOIN seen ON seen.cart_id = ct.cart_id
WHERE seen.last >= (SELECT MAX(ts) FROM cart_events) - INTERVAL 1 DAY
"""


STREAM_CART_STATE_SQL = _live_sql()
