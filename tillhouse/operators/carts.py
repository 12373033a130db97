"""Till carts rebuilt from their event log, then checked, priced and discounted.

Events arrive as ``add``, ``remove``, ``clear``, ``hold`` and ``checkout``,
numbered per cart by ``seq``.  Re-delivered copies share (cart_id, seq) and are
dropped first; arrival order and ``ts`` never decide the order, ``seq`` does.

``clear``, ``hold`` and ``checkout`` are *resets*: they empty the cart.  The
resets cut each cart into *segments*; an event's segment number is the count
of resets before it, computed with a chunked running count (no per-cart window
over the whole cart).  Then everything is an equi-join:

* an add belongs to the segment it was made in, and the reset that closes the
  segment (a hold or a checkout) takes its lines;
* a remove deletes the add named by ``target_seq`` when that add is in the
  same segment and came before the remove; otherwise it does nothing;
* the open cart is the last segment, which no reset has closed yet.

Adds never merge: two adds of one product are two lines, identified by the seq
of their add event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import STRICT_JSON
from tillhouse.functions.lineage import materialize
from tillhouse.functions.money import TOTAL_TYPE, line_amount
from tillhouse.functions.sequences import chunked_running_sum

RESETS = ("clear", "hold", "checkout")
SEQ_CHUNK = 1024
LINE_COLUMNS = ["cart_id", "line_seq", "user_id", "ts", "product_id", "quantity", "apply_to"]


def dedupe_events(cart_events: DataFrame) -> DataFrame:
    """One event per (cart_id, seq); re-delivered copies are exact duplicates."""
    return cart_events.dropDuplicates(["cart_id", "seq"])


def with_segments(events: DataFrame) -> DataFrame:
    """Add ``segment``: the number of resets before each event in its cart."""
    is_reset = F.col("op").isin(*RESETS).cast("long")
    counted = chunked_running_sum(events, ["cart_id"], ["seq"], is_reset,
                                  F.floor(F.col("seq") / SEQ_CHUNK), "_resets_upto")
    return counted.withColumn("segment", F.col("_resets_upto") - is_reset).drop("_resets_upto")


def segment_lines(events: DataFrame) -> DataFrame:
    """Every add that was not removed within its segment, with its segment number.

    Input: deduplicated events with ``segment``.  Output columns: the line
    columns plus ``segment``.
    """
    adds = events.filter(F.col("op") == "add").select(
        "cart_id", F.col("seq").alias("line_seq"), "user_id", "ts", "product_id", "quantity",
        "apply_to", "segment")
    removes = events.filter((F.col("op") == "remove") & F.col("target_seq").isNotNull()).select(
        "cart_id", F.col("target_seq").alias("line_seq"), F.col("seq").alias("remove_seq"),
        F.col("segment").alias("remove_segment"))
    removed = adds.join(removes, ["cart_id", "line_seq"]).filter(
        (F.col("remove_segment") == F.col("segment")) & (F.col("remove_seq") > F.col("line_seq"))
    ).select("cart_id", "line_seq").distinct()
    return adds.join(removed, ["cart_id", "line_seq"], "left_anti")


def closing_resets(events: DataFrame) -> DataFrame:
    """Resets with the segment they close: cart_id, segment, op, seq, ts, user_id and payment."""
    return events.filter(F.col("op").isin(*RESETS)).select(
        "cart_id", "segment", "op", F.col("seq").alias("reset_seq"),
        F.col("ts").alias("reset_ts"), F.col("user_id").alias("reset_user_id"),
        "payment_method", "amount_received")


def replay(cart_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines with segment, closing resets) of the deduplicated event log.

    The segmented events feed both results (and every later step), so they
    are written once to the checkpoint folder instead of being recomputed per
    branch.
    """
    events = materialize(with_segments(dedupe_events(cart_events)))
    return segment_lines(events), closing_resets(events)


def replay_carts(cart_events: DataFrame) -> DataFrame:
    """The open lines of every cart: adds after its last reset that were not removed.

    Only the last reset of a cart matters here, so this needs no segments: the
    last reset per cart is a grouped maximum (combined map-side, so a busy cart
    costs one partial row per task), and a remove of an open add always comes
    after that reset.
    """
    events = dedupe_events(cart_events)
    last = events.filter(F.col("op").isin(*RESETS)).groupBy("cart_id").agg(
        F.max("seq").alias("_last"))
    adds = events.filter(F.col("op") == "add").join(last, "cart_id", "left").filter(
        F.col("seq") > F.coalesce(F.col("_last"), F.lit(0))).select(
        "cart_id", F.col("seq").alias("line_seq"), "user_id", "ts", "product_id", "quantity",
        "apply_to")
    removes = events.filter((F.col("op") == "remove") & F.col("target_seq").isNotNull()).select(
        "cart_id", F.col("target_seq").alias("line_seq"), F.col("seq").alias("_remove_seq"))
    removed = (adds.select("cart_id", "line_seq").join(removes, ["cart_id", "line_seq"])
               .filter(F.col("_remove_seq") > F.col("line_seq"))
               .select("cart_id", "line_seq").distinct())
    return adds.join(removed, ["cart_id", "line_seq"], "left_anti").select(*LINE_COLUMNS)


def lines_closed_by(cart_events: DataFrame, ops: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(lines, resets) for resets whose op is in ``ops``: each line carries its reset's seq."""
    lines, resets = replay(cart_events)
    chosen = resets.filter(F.col("op").isin(*ops))
    closed = lines.join(chosen.select("cart_id", "segment", "reset_seq"), ["cart_id", "segment"])
    return closed.select(*LINE_COLUMNS, "reset_seq"), chosen


def number_lines(lines: DataFrame) -> DataFrame:
    """cart_id, line_seq, line_no: position of each line in its cart from 1, no gaps."""
    numbered = chunked_running_sum(lines, ["cart_id"], ["line_seq"], F.lit(1).cast("long"),
                                   F.floor(F.col("line_seq") / SEQ_CHUNK), "line_no")
    return numbered.select("cart_id", "line_seq", F.col("line_no").cast("int").alias("line_no"))


def _carton(apply_to: str = "apply_to") -> Column:
    return F.coalesce(F.col(apply_to) == "carton", F.lit(False))


def _catalogue(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        F.col("image").alias("product_image"), "unit_per_carton", "carton_cost_price",
        "carton_selling_price", "unit_cost_price", "unit_selling_price",
        F.col("quantity").alias("on_hand"), F.lit(True).alias("_known"))


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of known products with cost, price and line_total at catalogue prices.

    Carton lines take the carton prices, every other measure the unit ones.
    Extra product columns (product_name, product_image, unit_per_carton,
    on_hand) are kept for later steps.
    """
    priced = lines.join(_catalogue(products), "product_id")
    return (priced
            .withColumn("cost", F.when(_carton(), F.col("carton_cost_price"))
                        .otherwise(F.col("unit_cost_price")))
            .withColumn("price", F.when(_carton(), F.col("carton_selling_price"))
                        .otherwise(F.col("unit_selling_price")))
            .withColumn("line_total", line_amount("quantity", "price").cast(TOTAL_TYPE))
            .drop("carton_cost_price", "carton_selling_price", "unit_cost_price",
                  "unit_selling_price", "_known"))


def needed_units() -> Column:
    """Units a line takes from stock: cartons × pack size (NULL counts as 1), else the quantity."""
    return F.when(_carton(), F.col("quantity").cast("long") * F.coalesce(
        F.col("unit_per_carton"), F.lit(1)).cast("long")).otherwise(F.col("quantity").cast("long"))


def stock_check(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with needed_units, on_hand and verdict: unknown_product, insufficient or ok.

    Every line is checked alone against the stored stock; equality passes.
    """
    joined = lines.join(_catalogue(products), "product_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    need = F.when(known, needed_units())
    return (joined.withColumn("needed_units", need)
            .withColumn("on_hand", F.when(known, F.col("on_hand")))
            .withColumn("verdict", F.when(~known, "unknown_product")
                        .when(F.col("needed_units") > F.col("on_hand"), "insufficient")
                        .otherwise("ok")))


def daily_promos(product_promos: DataFrame, days: Column) -> DataFrame:
    """product_id, day, promos: for each measure the smallest enabled promotion of a product on a day.

    A promotion covers the days whose midnight lies within [start_at, end_at].  Only days
    from ``days.first`` to ``days.last`` get rows, so one without a real end stays short.
    """
    start = F.to_date("start_at")
    starts = F.when(start.cast("timestamp_ntz") < F.col("start_at"), F.date_add(start, 1)).otherwise(start)
    spans = product_promos.filter("status").select(
        "product_id", "applies_to", F.struct(F.col("id").alias("promo_id"), "discount_type", "discount_value").alias("promo"),
        F.greatest(starts, days["first"]).alias("from"), F.least(F.to_date("end_at"), days["last"]).alias("to"))
    covered = spans.filter((F.col("from") <= F.col("to")) & F.col("product_id").isNotNull()).select(
        "product_id", "applies_to", "promo", F.explode(F.sequence("from", "to")).alias("day"))
    return covered.groupBy("product_id", "day", "applies_to").agg(F.min("promo").alias("promo")).groupBy(
        "product_id", "day").agg(F.collect_list(F.struct("applies_to", "promo")).alias("promos"))


def match_promos(lines: DataFrame, product_promos: DataFrame) -> DataFrame:
    """Each line with the smallest enabled promotion id that applies on its day.

    A promotion applies when it is for the line's product, enabled, for the
    line's measure or 'both', and midnight of the line's date lies within
    [start_at, end_at].  Lines without one get NULL promo columns.  Promotions
    that overlap are reduced to one row for each day first, so a line meets at most one row.
    """
    day = F.to_date("ts")
    days = lines.agg(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()
    known = daily_promos(product_promos.filter(F.col("start_at").isNotNull() & F.col("end_at").isNotNull()), days)
    fits = F.filter("promos", lambda p: (p["applies_to"] == F.col("apply_to")) | (p["applies_to"] == "both"))
    chosen = F.array_min(F.transform(fits, lambda p: p["promo"]))
    matched = lines.withColumn("day", day).join(known, ["product_id", "day"], "left").withColumn("promo", chosen)
    return matched.select(*lines.columns, "promo.promo_id", "promo.discount_type", "promo.discount_value")


def net_price(price: Column, discount_type: Column, discount_value: Column) -> Column:
    """Price after a promotion, rounded to 2 places half away from zero, never below 0.

    percent: price × (1 − value ÷ 100); fiat: price − value; none: price.
    """
    pct = F.round(price * (F.lit(1) - discount_value / F.lit(100)), 2)
    fiat = price - discount_value
    raw = (F.when(discount_type == "percent", pct).when(discount_type == "fiat", fiat)
           .otherwise(price))
    return F.greatest(raw, F.lit(0)).cast("decimal(10,2)")


def apply_discounts(priced: DataFrame, product_promos: DataFrame) -> DataFrame:
    """Priced lines with promo_id, discount columns, net_price and line_total after discount."""
    matched = match_promos(priced, product_promos)
    return (matched.withColumn("net_price", net_price(F.col("price"), F.col("discount_type"),
                                                      F.col("discount_value")))
            .withColumn("line_total", line_amount("quantity", "net_price").cast(TOTAL_TYPE)))


def cart_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """cart_id, line_count, subtotal (catalogue prices) and names in line order."""
    priced = price_lines(lines, products)
    return priced.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_total").cast(TOTAL_TYPE).alias("subtotal"),
        F.transform(F.array_sort(F.collect_list(F.struct("line_seq", "product_name"))),
                    lambda s: s["product_name"]).alias("names"))


def _money_text(col: str) -> Column:
    """Money as text with exactly 2 decimals (the column is decimal(10,2))."""
    return F.col(col).cast("decimal(10,2)").cast("string")


def pack_lines(priced: DataFrame, group_keys: list[str]) -> DataFrame:
    """Pack priced lines per ``group_keys`` into held-cart JSON text, in line order.

    Each element: id (position from 1), productId, name, image, quantity as
    text, applyto, cost and price as 2-decimal text, promoId null, totalcost.
    """
    numbered = chunked_running_sum(priced, group_keys, ["line_seq"], F.lit(1).cast("long"),
                                   F.floor(F.col("line_seq") / SEQ_CHUNK), "_pos")
    element = F.struct(
        F.col("line_seq").alias("_order"),
        F.col("_pos").alias("id"), F.col("product_id").alias("productId"),
        F.col("product_name").alias("name"), F.col("product_image").alias("image"),
        F.col("quantity").cast("string").alias("quantity"), F.col("apply_to").alias("applyto"),
        _money_text("cost").alias("cost"), _money_text("price").alias("price"),
        F.lit(None).cast("bigint").alias("promoId"),
        F.col("line_total").alias("totalcost"))
    packed = numbered.groupBy(*group_keys).agg(F.array_sort(F.collect_list(element)).alias("_lines"))
    return packed.withColumn("cart_products", F.to_json(
        F.transform("_lines", lambda e: e.dropFields("_order")), {"ignoreNullFields": "false"}))


def pack_held_carts(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """One row per hold event: cart_id, hold_seq, user_id, created_at and cart_products JSON."""
    lines, holds = lines_closed_by(cart_events, ("hold",))
    priced = price_lines(lines, products)
    packed = pack_lines(priced, ["cart_id", "reset_seq"])
    return (holds.join(packed, ["cart_id", "reset_seq"], "left")
            .select("cart_id", F.col("reset_seq").alias("hold_seq"),
                    F.col("reset_user_id").alias("user_id"), F.col("reset_ts").alias("created_at"),
                    F.coalesce("cart_products", F.lit("[]")).alias("cart_products")))


NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def restore_carts(hold_carts: DataFrame) -> DataFrame:
    """Typed lines of every held cart whose JSON parses as an array of objects.

    hold_id, line_no (position from 1), product_id, name, quantity (number or
    text), apply_to, cost and price as decimals; the held rows stay as they are.
    """
    # Read as a field and as an item of an array: no text behind the cart's own array fits both.
    value = F.from_json(F.concat(F.lit('{"v":'), "cart_products", F.lit("}")), "v array<string>", STRICT_JSON)["v"]
    whole = F.from_json(F.concat(F.lit("["), "cart_products", F.lit("]")), "array<string>", STRICT_JSON)
    items = hold_carts.where(F.size(whole) == 1).select(
        F.col("id").alias("hold_id"), F.posexplode(value).alias("pos", "item"))
    objects = items.filter(F.json_object_keys("item").isNotNull())

    def get(name):
        return F.get_json_object("item", f"$.{name}")

    def integer(text, to):
        return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(to))

    def decimal(text):
        return F.when(text.rlike(NUMBER_TEXT), text.try_cast("decimal(10,2)"))

    return objects.select(
        "hold_id", (F.col("pos") + 1).cast("int").alias("line_no"),
        integer(get("productId"), "bigint").alias("product_id"),
        get("name").alias("name"),
        integer(get("quantity"), "int").alias("quantity"),
        get("applyto").alias("apply_to"),
        decimal(get("cost")).alias("cost"), decimal(get("price")).alias("price"))
