"""Continuous checkout posting: every till checkout judged and posted exactly once.

Events are grouped into ``applyInPandasWithState`` by a hash bucket of the cart id
(one Python call per busy bucket instead of one per cart).  Because seq runs
from 1 without gaps in each cart, a cart's state is its next expected seq, the
open lines of its current segment and any events that arrived early; a
checkout is closed only when every earlier event of its cart is in, so late
events are never missed and re-delivered copies change nothing.  There is no
event-time cutoff, so a cart's state is kept for good; once a cart has
nothing open or pending it shrinks to its next expected seq, which is what
recognises a copy that is re-delivered much later.

Each micro-batch's closed checkouts are written once in ``foreachBatch``.  The operators of
the batch job then check their lines against stock, price and discount them, judge the
payments and give accepted checkouts their sale ids: the largest id already used (stored
checkouts and earlier batches) plus the rank among the batch's accepted checkouts by
(ts, cart_id, seq).  Posted rows, sold lines and
stock movements are written to folders keyed by batch id, so a retried batch
overwrites its own output and nothing is posted twice.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tillhouse.operators import carts, checkout
from tillhouse.operators.inventory import sale_units
from tillhouse.sources import ShopTables
from tillhouse.plans.till import POST_CHECKOUTS_SQL
from tillhouse.streaming.common import batch_writer, read_batches, run_folder, run_to_end, table_stream

CLOSED_SCHEMA = "cart_id bigint, checkout string, lines string"
STATE_SCHEMA = "carts string"
DEFAULT_BUCKETS = 256
POSTED_SCHEMA = ("cart_id bigint, checkout_seq bigint, user_id bigint, verdict string, sale_id bigint, "
                 "total decimal(20,2), paid_amount decimal(20,2), change_given decimal(20,2), "
                 "created_at timestamp_ntz, payment_method string")
CHECKOUT_TYPE = "seq bigint, user_id bigint, ts string, payment_method string, amount_received string"
SOLD_SCHEMA = ("sale_id bigint, line_seq bigint, product_id bigint, quantity int, apply_to string, "
               "cost_price decimal(10,2), selling_price decimal(10,2), line_total decimal(20,2)")
LINE_TYPE = ("array<struct<line_seq:bigint,user_id:bigint,ts:string,product_id:bigint,quantity:int,"
             "apply_to:string>>")


def _advance_cart(cart_id: int, cart: list, arrived: dict, out: list) -> list:
    """The cart ``[next seq, open lines, waiting events]`` once the events that continue its seq are applied."""
    position, lines, waiting = cart[0], dict(cart[1]), dict(cart[2]) | arrived
    while position in waiting:
        op, target, text = waiting.pop(position)
        if op == "add":
            lines[position] = text
        elif op == "remove":
            lines.pop(target, None)
        elif op in carts.RESETS:
            if op == "checkout":
                out.append((cart_id, text, f"[{','.join(lines.values())}]"))
            lines = {}
        position += 1
    return [position, list(lines.items()), list(waiting.items())]


def _bucket_advance(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The bucket's checkouts whose earlier events are all in, with the lines they close."""
    known = json.loads(state.get[0]) if state.exists else {}
    arrived: dict = defaultdict(dict)
    for pdf in batches:
        columns = (pdf[name].tolist() for name in ("cart_id", "seq", "op", "target_seq", "event"))
        for cart_id, seq, *event in zip(*columns):
            arrived[cart_id][seq] = event
    out: list = []
    for cart_id, events in arrived.items():
        cart = known.get(str(cart_id), 1)
        cart = cart if isinstance(cart, list) else [cart, [], []]
        cart = _advance_cart(cart_id, cart, {seq: e for seq, e in events.items() if seq >= cart[0]}, out)
        known[str(cart_id)] = cart if cart[1] or cart[2] else cart[0]
    state.update((json.dumps(known, separators=(",", ":")),))
    if out:
        yield pd.DataFrame.from_records(out, columns=["cart_id", "checkout", "lines"])


def closed_checkouts(events: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Streaming checkouts with the lines they close, each emitted once when its cart's prefix is complete.

    ``checkout`` and ``lines`` are JSON of ``CHECKOUT_TYPE`` and ``LINE_TYPE``.

    Every cart stays in its bucket's state (finished carts as their next seq only),
    so size ``buckets`` with the number of carts kept: about one bucket per ten
    thousand carts keeps each bucket's state a few hundred kilobytes.
    """
    at = F.col("ts").cast("string").alias("ts")
    line = F.to_json(F.struct(F.col("seq").alias("line_seq"), "user_id", at, "product_id", "quantity", "apply_to"))
    paid = F.to_json(F.struct("seq", "user_id", at, "payment_method",
                              F.col("amount_received").cast("string").alias("amount_received")))
    steps = events.select(
        F.pmod(F.xxhash64("cart_id"), F.lit(buckets)).alias("bucket"), "cart_id", "seq", "op",
        # seq starts at 1: a remove that names no earlier line takes nothing
        F.when(F.col("target_seq") < F.col("seq"), F.col("target_seq")).otherwise(0).alias("target_seq"),
        F.when(F.col("op") == "add", line).when(F.col("op") == "checkout", paid).otherwise("").alias("event"))
    return steps.groupBy("bucket").applyInPandasWithState(
        _bucket_advance, CLOSED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def _closed_events(closed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines, checkouts) of closed checkouts, as :func:`carts.lines_closed_by` gives them."""
    parsed = closed.select("cart_id", F.from_json("checkout", CHECKOUT_TYPE).alias("c"), "lines")
    lines = parsed.select("cart_id", F.col("c.seq").alias("reset_seq"), F.inline(F.from_json("lines", LINE_TYPE)))
    checkouts = parsed.select(
        "cart_id", F.col("c.seq").alias("reset_seq"), F.col("c.user_id").alias("reset_user_id"),
        F.col("c.ts").cast("timestamp_ntz").alias("reset_ts"), "c.payment_method",
        F.col("c.amount_received").cast("decimal(10,2)").alias("amount_received"))
    return lines.withColumn("ts", F.col("ts").cast("timestamp_ntz")), checkouts


def _poster(spark: SparkSession, base: str, t: ShopTables):
    keep = batch_writer(f"{base}/closed")

    def post(df: DataFrame, batch_id: int) -> None:
        # Every action on ``df`` itself would take the micro-batch through the carts' state again.
        keep(df, batch_id)
        lines, checkouts = _closed_events(spark.read.schema(df.schema).parquet(f"{base}/closed/batch_id={batch_id}"))
        priced = checkout.admitted_lines(lines, t.products, t.product_promos)
        earlier = read_batches(spark, f"{base}/posted", POSTED_SCHEMA).filter(F.col("batch_id") < batch_id)
        used = t.checkouts.select("id").unionByName(earlier.select(F.col("sale_id").alias("id")))
        posted = checkout.posted_rows(checkout.judge(checkouts, priced), used)
        posted.write.mode("overwrite").parquet(f"{base}/posted/batch_id={batch_id}")
        done = spark.read.schema(POSTED_SCHEMA).parquet(f"{base}/posted/batch_id={batch_id}")
        checkout.post_sales(done, priced).write.mode("overwrite").parquet(f"{base}/lines/batch_id={batch_id}")
        sold = spark.read.schema(SOLD_SCHEMA).parquet(f"{base}/lines/batch_id={batch_id}")
        packs = t.products.select(F.col("id").alias("product_id"), "unit_per_carton")
        units = sold.join(packs, "product_id").groupBy("product_id").agg(
            F.coalesce(F.sum(sale_units()), F.lit(0)).alias("units_sold"))
        units.write.mode("overwrite").parquet(f"{base}/stock_moves/batch_id={batch_id}")
    return post


def posted_checkouts(spark: SparkSession, base: str) -> DataFrame:
    return read_batches(spark, f"{base}/posted", POSTED_SCHEMA).select(
        "cart_id", "checkout_seq", "user_id", "verdict", "sale_id", "total", "paid_amount",
        "change_given", "created_at")


def current_stock(spark: SparkSession, base: str, products: DataFrame) -> DataFrame:
    """id, quantity: stored stock less every unit the stream has posted as sold."""
    moves = read_batches(spark, f"{base}/stock_moves", "product_id bigint, units_sold long")
    sold = moves.groupBy("product_id").agg(F.sum("units_sold").alias("_u"))
    return products.join(sold.withColumnRenamed("product_id", "id"), "id", "left").select(
        "id", (F.col("quantity") - F.coalesce("_u", F.lit(0))).cast("bigint").alias("quantity"))


def run_stream_post_checkouts(spark: SparkSession, folder: str, landing: str | None = None,
                              run: str | None = None,
                              max_files_per_trigger: int | None = None,
                              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Post every checkout in the available events and return all posted rows of the run."""
    t = ShopTables(spark, folder)
    base = run_folder(spark, "stream_post_checkouts", run)
    events = table_stream(spark, "cart_events", folder, landing, max_files_per_trigger)
    writer = closed_checkouts(events, buckets).writeStream.outputMode("append").foreachBatch(_poster(spark, base, t))
    run_to_end(writer, f"{base}/checkpoint")
    return posted_checkouts(spark, base)


def stream_post_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_post_checkouts(spark, folder)


# Checking SQL: over one arrival of events the stream numbers sales as the batch job does.
STREAM_POST_CHECKOUTS_SQL = POST_CHECKOUTS_SQL
