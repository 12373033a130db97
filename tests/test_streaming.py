import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tillhouse.operators import inventory
from tillhouse.plans import reports, stock
from tillhouse.streaming import daily_sales, stock_alerts

from tests.conftest import rows_of_spark


def _same(a, b):
    na, ra = rows_of_spark(a)
    nb, rb = rows_of_spark(b.select(*na))
    assert sorted(ra, key=repr) == sorted(rb, key=repr)


def test_stream_daily_sales_equals_batch_across_restart(spark, small_folder):
    t = reports.ShopTables(spark, small_folder)
    landing = tempfile.mkdtemp(prefix="lines-")
    run = tempfile.mkdtemp(prefix="run-")
    lines = t.checkout_lines
    lines.filter(F.col("id") % 2 == 0).write.mode("append").parquet(landing)
    daily_sales.run_stream_daily_sales(spark, small_folder, landing=landing, run=run)
    lines.filter(F.col("id") % 2 == 1).write.mode("append").parquet(landing)
    # restart from the same checkpoint: the first half must not be counted twice
    got = daily_sales.run_stream_daily_sales(spark, small_folder, landing=landing, run=run)
    _same(got, reports.daily_gross_profit(spark, small_folder))


def test_stream_stock_alerts_equals_ledger_crossings(spark, small_folder):
    t = stock.ShopTables(spark, small_folder)
    moves = inventory.movements(t.products, t.purchases, t.checkouts, t.checkout_lines)
    cut = moves.agg(F.percentile_approx(F.col("ts").cast("timestamp").cast("long"), 0.5)).first()[0]
    landing = tempfile.mkdtemp(prefix="moves-")
    run = tempfile.mkdtemp(prefix="run-")
    moves.filter(F.col("ts").cast("timestamp").cast("long") <= cut).write.mode("append").parquet(landing)
    stock_alerts.run_stream_stock_alerts(spark, small_folder, landing=landing, run=run)
    moves.filter(F.col("ts").cast("timestamp").cast("long") > cut).write.mode("append").parquet(landing)
    got = stock_alerts.run_stream_stock_alerts(spark, small_folder, landing=landing, run=run)
    want = inventory.stock_crossings(t.products, t.purchases, t.checkouts, t.checkout_lines)
    assert want.count() > 0
    _same(got, want)
    # staged movements keep their order over many micro-batches
    spread = stock_alerts.stage_movements(spark, small_folder, tempfile.mkdtemp(prefix="moves-"), slices=3)
    _same(stock_alerts.run_stream_stock_alerts(spark, small_folder, landing=spread, max_files_per_trigger=1), want)


def test_shuffled_movements_give_the_same_crossings_and_one_alert_each(spark, small_folder, tmp_path):
    t = stock.ShopTables(spark, small_folder)
    moves = inventory.movements(t.products, t.purchases, t.checkouts, t.checkout_lines)
    day = F.datediff(F.to_date("ts"), F.lit("2024-01-01").cast("date"))
    # Three arrivals; a fifth of the movements come up to a hundred days after others.
    arrival = F.least(F.lit(2), F.floor((day + F.when(F.crc32(F.col("source_id").cast("string").cast("binary")) % 5 == 0, 100)
                                         .otherwise(0)) / 250))
    for part in range(3):
        moves.where(arrival == part).repartition(2).write.mode("append").parquet(str(tmp_path / "moves"))
        got = stock_alerts.run_stream_stock_alerts(spark, small_folder, landing=str(tmp_path / "moves"),
                                                   run=str(tmp_path / "run"), lateness=timedelta(days=110))
    want = inventory.stock_crossings(t.products, t.purchases, t.checkouts, t.checkout_lines)
    _same(got, want)
    alerts = spark.read.parquet(str(tmp_path / "run" / "notifications.parquet"))
    newest = moves.agg(F.max("ts")).first()[0]
    final = want.where(F.col("ts") < F.lit(newest - timedelta(days=110))).select("product_id", "ts")
    _same(alerts.select(F.col("row_id").alias("product_id"), F.col("created_at").alias("ts")), final)
    assert 0 < final.count() < want.count()


class Kept(dict):
    """A map or value state held in memory, with the calls that the stock latch makes."""

    def get(self):
        return self.getValue(())

    def getValue(self, key):
        return dict.get(self, key)

    def updateValue(self, key, value):
        self[key] = value

    def update(self, value):
        self[()] = value

    removeKey = dict.__delitem__


def test_a_long_history_is_kept_and_applied_in_small_blocks(monkeypatch):
    from types import SimpleNamespace as Made
    monkeypatch.setattr(stock_alerts, "BLOCK_ROWS", 100)
    states = {}
    latch, day = stock_alerts.StockLatch(), 86_400_000_000
    latch.init(Made(getMapState=lambda name, *_: states.setdefault(name, Kept()), registerTimer=lambda at: None,
                    getValueState=lambda name, *_: states.setdefault(name, Kept()), deleteTimer=lambda at: None))
    # Made-up movements, newest first: every one takes the product across its threshold.
    rows = [dict(product_id=1, ts_us=i * day, kind="sale", source_id=i, delta=1 if i % 2 else -1, opening=10,
                 latch=False, threshold=9) for i in reversed(range(1000))]
    list(latch.handleInputRows((0,), iter(rows), None))
    assert max(len(block[0]) for block in states["waiting"].values()) <= 16
    found = []
    for passed in (499, 2000):
        found += latch.handleExpiredTimer((0,), Made(getCurrentWatermarkInMs=lambda: passed * day // 1000), None)
        assert len(found) == min(passed + 1, 1000)
    assert [row.source_id for row in found] == list(range(1000)) and not states["waiting"]


def test_stream_cart_state_equals_batch_with_late_events(spark, small_folder):
    from tillhouse.operators import carts
    from tillhouse.streaming import cart_state
    t = stock.ShopTables(spark, small_folder)
    ev = t.cart_events
    landing = tempfile.mkdtemp(prefix="events-")
    run = tempfile.mkdtemp(prefix="run-")
    # two arrivals; the second also re-delivers some events of the first
    ev.filter(F.col("seq") % 3 != 0).write.mode("append").parquet(landing)
    cart_state.run_stream_cart_state(spark, small_folder, landing=landing, run=run)
    ev.filter((F.col("seq") % 3 == 0) | (F.col("seq") == 1)).write.mode("append").parquet(landing)
    got = cart_state.run_stream_cart_state(spark, small_folder, landing=landing, run=run)
    newest = ev.agg(F.max("ts")).first()[0]
    last = ev.groupBy("cart_id").agg(F.max("ts").alias("last"))
    alive = last.filter(F.col("last") >= F.lit(newest - timedelta(days=1)))
    want = carts.cart_totals(carts.replay_carts(ev), t.products).join(alive.select("cart_id"), "cart_id")
    assert want.count() > 0
    _same(got, want)


def test_carts_come_back_after_expiry_with_late_events(spark, small_folder):
    from datetime import datetime
    from tillhouse.sources.schemas import SCHEMAS
    from tillhouse.streaming import cart_state
    # made-up events: cart 1 rests for weeks, then goes on; a remove of its first line arrives last
    def add(cart, seq, day, quantity):
        return (cart, seq, datetime(2025, 1, day), 1, "add", None, 1, quantity, "unit", None, None)
    arrivals = [[add(1, 1, 1, 1), add(1, 2, 1, 2)], [add(2, 1, 20, 5)], [add(2, 1, 20, 5), add(1, 4, 20, None)],
                [(1, 3, datetime(2025, 1, 2), 1, "remove", 1, None, None, None, None, None)]]
    landing, run = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="run-")
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, SCHEMAS["cart_events"]).coalesce(1).write.mode("append").parquet(landing)
        got = cart_state.run_stream_cart_state(spark, small_folder, landing=landing, run=run, buckets=1 + i // 3)
    price = stock.ShopTables(spark, small_folder).products.filter("id = 1").first()["unit_selling_price"]
    assert {r["cart_id"]: (r["line_count"], r["subtotal"]) for r in got.collect()} == {
        1: (2, 2 * price), 2: (1, 5 * price)}


def test_stream_post_checkouts_equals_batch(spark, small_folder):
    from tillhouse.operators import checkout
    from tillhouse.streaming import post_checkouts
    t = stock.ShopTables(spark, small_folder)
    ev = t.cart_events
    landing = tempfile.mkdtemp(prefix="events-")
    run = tempfile.mkdtemp(prefix="run-")
    ev.filter(F.col("seq") % 4 != 1).write.mode("append").parquet(landing)
    post_checkouts.run_stream_post_checkouts(spark, small_folder, landing=landing, run=run)
    ev.filter((F.col("seq") % 4 == 1) | (F.col("seq") == 2)).write.mode("append").parquet(landing)
    got = post_checkouts.run_stream_post_checkouts(spark, small_folder, landing=landing, run=run)
    want, _ = checkout.post_checkouts(ev, t.products, t.product_promos, t.checkouts)
    cols = ["cart_id", "checkout_seq", "user_id", "verdict", "total", "paid_amount", "change_given",
            "created_at"]
    _same(got.select(*cols), want.select(*cols))
    ids = got.filter("verdict = 'accepted'").select("sale_id")
    top = t.checkouts.agg(F.max("id")).first()[0]
    assert ids.distinct().count() == ids.count() and ids.agg(F.min("sale_id")).first()[0] > top
    assert got.filter("verdict <> 'accepted' and sale_id is not null").count() == 0


def test_a_micro_batch_goes_through_the_carts_once(spark, small_folder, tmp_path, monkeypatch):
    from tillhouse.streaming import post_checkouts
    advance, calls = post_checkouts._bucket_advance, str(tmp_path / "calls")

    def counted(key, batches, state):
        with open(calls, "a") as log:
            log.write(f"{key[0]}\n")
        yield from advance(key, batches, state)

    monkeypatch.setattr(post_checkouts, "_bucket_advance", counted)
    run = str(tmp_path / "run")
    posted = post_checkouts.run_stream_post_checkouts(spark, small_folder, run=run, buckets=8)
    assert sorted(open(calls).read().split()) == [str(bucket) for bucket in range(8)]
    # The stock that is left is the stored one less the units of the accepted sales' lines.
    t = stock.ShopTables(spark, small_folder)
    lines = spark.read.schema(post_checkouts.SOLD_SCHEMA).parquet(f"{run}/lines")
    assert {r[0] for r in lines.select("sale_id").collect()} == {r.sale_id for r in posted.collect() if r.sale_id}
    sold = lines.join(t.products.select(F.col("id").alias("product_id"), "unit_per_carton"), "product_id").groupBy(
        F.col("product_id").alias("id")).agg(F.sum(F.coalesce(inventory.sale_units(), F.lit(0))).alias("sold"))
    _same(post_checkouts.current_stock(spark, run, t.products), t.products.join(sold, "id", "left").select(
        "id", (F.col("quantity") - F.coalesce("sold", F.lit(0))).cast("bigint").alias("quantity")))


def test_promotion_edits_move_the_deadline_however_late(spark, tmp_path):
    from datetime import datetime as d
    from tillhouse.sources.schemas import PROMO_SAVES
    from tillhouse.streaming import promo_expiry
    landing, run = str(tmp_path / "saves"), str(tmp_path / "run")

    def arrive(*saves):
        rows_ = [(i, promo, saved, None, 7, d(2025, 1, 1), end) for i, promo, saved, end in saves]
        spark.createDataFrame(rows_, PROMO_SAVES).write.mode("append").parquet(landing)
        found = promo_expiry.run_stream_promo_expiry(spark, "unused", landing=landing, run=run, lateness=timedelta(days=30))
        return sorted((r.promo_id, r.save_id, r.expired_at) for r in found.collect())

    first = arrive((1, 1, d(2025, 1, 1), d(2025, 2, 1)), (2, 2, d(2025, 1, 1), d(2025, 1, 5)),
                   (3, 3, d(2025, 2, 10), d(2025, 3, 1)))
    assert first == [(1, 1, d(2025, 2, 1)), (2, 2, d(2025, 1, 5))]
    # The edit of promotion 1 was saved in time but arrives late; that of promotion 2 came too late.
    second = arrive((4, 1, d(2025, 1, 20), d(2025, 6, 1)), (5, 2, d(2025, 2, 11), d(2025, 6, 1)))
    assert second == [(2, 2, d(2025, 1, 5))]
    assert arrive((6, 4, d(2025, 7, 1), d(2025, 6, 30))) == [
        (1, 4, d(2025, 6, 1)), (2, 2, d(2025, 1, 5)), (3, 3, d(2025, 3, 1)), (4, 6, d(2025, 7, 1))]


def test_expired_promotions_alert_once_and_leave_a_mark(spark, tmp_path):
    from tillhouse.sources.schemas import PROMO_SAVES
    from tillhouse.streaming import promo_expiry
    landing, run = str(tmp_path / "saves"), str(tmp_path / "run")
    for month in range(1, 5):
        # Made-up promotions: ten a month that run for two days, and an edit of an expired one.
        saves = [(100 * month + i, 100 * month + i, datetime(2025, month, 1), None, 7, datetime(2025, month, 1),
                  datetime(2025, month, 3)) for i in range(10)]
        saves += [(month, 100, datetime(2025, month, 20), None, 7, datetime(2025, 1, 1), datetime(2026, 1, 1))]
        spark.createDataFrame(saves, PROMO_SAVES).write.mode("append").parquet(landing)
        found = promo_expiry.run_stream_promo_expiry(spark, "unused", landing=landing, run=run)
        alerts = spark.read.parquet(f"{run}/notifications.parquet")
        assert found.count() == 10 * month
        assert alerts.count() == alerts.select("row_id").distinct().count() == 10 * month
        state = spark.read.format("statestore").option("path", f"{run}/checkpoint")
        assert state.option("stateVarName", "saves").option("flattenCollectionTypes", True).load().count() == 0
        assert state.option("stateVarName", "expired").load().count() == 10 * month
    assert {r["type"] for r in alerts.select("type").distinct().collect()} == {"promo_due"}


def test_streams_read_tables_of_part_files(spark, folder, tmp_path):
    for name in ("checkouts", "checkout_lines", "products"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    parts, single = (sorted(map(str, daily_sales.stream_daily_sales(spark, at).collect()))
                     for at in (str(tmp_path), folder))
    assert parts == single and parts


def test_registered_stream_jobs_match_sql(spark, folder, duck):
    from tests.conftest import assert_matches_sql
    from tillhouse.streaming import cart_state, post_checkouts, promo_expiry
    assert_matches_sql(promo_expiry.stream_promo_expiry(spark, folder), duck,
                       promo_expiry.STREAM_PROMO_EXPIRY_SQL)
    assert_matches_sql(daily_sales.stream_daily_sales(spark, folder), duck,
                       daily_sales.STREAM_DAILY_SALES_SQL)
    assert_matches_sql(stock_alerts.stream_stock_alerts(spark, folder), duck,
                       stock_alerts.STREAM_STOCK_ALERTS_SQL)
    assert_matches_sql(cart_state.stream_cart_state(spark, folder), duck,
                       cart_state.STREAM_CART_STATE_SQL)
    assert_matches_sql(post_checkouts.stream_post_checkouts(spark, folder), duck,
                       post_checkouts.STREAM_POST_CHECKOUTS_SQL)
