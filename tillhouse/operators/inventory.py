"""Stock movements: deliveries, reversals and sales against the catalogue stock.

Stock is never overwritten from an earlier read: every job sums signed
movements per product (a map-side combined aggregate, so a best-selling
product costs one partial row per task) and joins the sums to the catalogue
once.  The catalogue given is the snapshot from before these movements.

Units: a sale line is in units or cartons by ``apply_to``; cartons convert at
the product's current pack size (NULL counts as 1), any other measure moves
nothing.  A delivery adds cartons × its own pack size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import next_ids
from tillhouse.functions.money import TOTAL_TYPE, line_amount
from tillhouse.functions.periods import hour_bucket
from tillhouse.functions.rules import integer_of
from tillhouse.functions.sequences import chunked_running_sums
from tillhouse.functions.text import field, is_object
from tillhouse.operators.tables import generated_columns


def pack(col: str = "unit_per_carton") -> Column:
    return F.coalesce(F.col(col), F.lit(1)).cast("long")


def sale_units(apply_to: str = "apply_to") -> Column:
    """Units a sold line takes out of stock (NULL for a measure that moves nothing)."""
    return (F.when(F.col(apply_to) == "unit", F.col("quantity").cast("long"))
            .when(F.col(apply_to) == "carton", F.col("quantity").cast("long") * pack()))


def sold_lines(checkouts: DataFrame, checkout_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose sale_id is a checkout (any status): product_id, id, ts, units."""
    heads = checkouts.select(F.col("id").alias("sale_id"), F.col("created_at").alias("ts"))
    packs = products.select(F.col("id").alias("product_id"), "unit_per_carton")
    lines = checkout_lines.join(heads, "sale_id").join(packs, "product_id")
    return lines.select("product_id", "id", "ts", sale_units().alias("units"))


def delivered_units() -> Column:
    return F.col("cartons").cast("long") * F.col("units_per_carton").cast("long")


def _apply_delta(products: DataFrame, deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy("product_id").agg(F.sum("delta").alias("_d"))
    return (products.select("id", "quantity")
            .join(sums.withColumnRenamed("product_id", "id"), "id", "left")
            .select("id", (F.col("quantity").cast("long") + F.coalesce("_d", F.lit(0)))
                    .alias("quantity")))


def deplete_stock(products: DataFrame, checkouts: DataFrame, checkout_lines: DataFrame) -> DataFrame:
    """id, quantity after subtracting every unit sold; stock may go negative."""
    sold = sold_lines(checkouts, checkout_lines, products).select(
        "product_id", (-F.coalesce("units", F.lit(0))).alias("delta"))
    return _apply_delta(products, sold)


def receive_purchases(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """id, quantity after adding every delivery at the delivery's own pack size."""
    got = purchases.filter(F.col("status") == "purchase").select(
        "product_id", F.coalesce(delivered_units(), F.lit(0)).alias("delta"))
    return _apply_delta(products, got)


def movements(products: DataFrame, purchases: DataFrame, checkouts: DataFrame,
              checkout_lines: DataFrame) -> DataFrame:
    """Signed stock movements of catalogue products: product_id, ts, kind, source_id, delta."""
    ids = products.select(F.col("id").alias("product_id"))
    moved = purchases.filter(F.col("status").isin("purchase", "reverse")
                             & F.col("cartons").isNotNull()
                             & F.col("units_per_carton").isNotNull()
                             & F.col("created_at").isNotNull())
    deliveries = moved.join(ids, "product_id", "left_semi").select(
        "product_id", F.col("created_at").alias("ts"), F.col("status").alias("kind"),
        F.col("id").alias("source_id"),
        F.when(F.col("status") == "purchase", delivered_units())
        .otherwise(-delivered_units()).alias("delta"))
    sales = sold_lines(checkouts, checkout_lines, products).filter(
        F.col("units").isNotNull() & F.col("ts").isNotNull()).select(
        "product_id", "ts", F.lit("sale").alias("kind"), F.col("id").alias("source_id"),
        (-F.col("units")).alias("delta"))
    return deliveries.unionByName(sales)


def opening_stock(products: DataFrame) -> DataFrame:
    """Stored stock, threshold and low-stock latch (NULL: false) of each product."""
    return products.select(F.col("id").alias("product_id"), F.col("quantity").cast("long").alias("_open"), "threshold",
                           F.coalesce("low_stock", F.lit(False)).alias("_latch0"))


def _running_stock(moves: DataFrame, opening: DataFrame) -> DataFrame:
    """Movements with the opening stock, the running delta ``_moved`` and the
    running movement count ``_n`` per product, in one chunked pass (chunks are hours,
    so one best-selling product is spread over many tasks)."""
    run = chunked_running_sums(
        moves, ["product_id"], ["ts", "kind", "source_id"],
        {"_moved": F.col("delta"), "_n": F.lit(1).cast("long")},
        hour_bucket("ts"))
    return run.join(opening, "product_id").withColumn(
        "balance", (F.col("_open") + F.col("_moved")).cast("long"))


def stock_ledger(products: DataFrame, purchases: DataFrame, checkouts: DataFrame,
                 checkout_lines: DataFrame) -> DataFrame:
    """Balance after every movement, from the stored quantity as opening stock.

    Ordered per product by (ts, kind, source_id).
    """
    moves = movements(products, purchases, checkouts, checkout_lines)
    return _running_stock(moves, opening_stock(products)).select(
        "product_id", "ts", "kind", "source_id", F.col("delta").cast("long").alias("delta"),
        "balance")


def stock_crossings(products: DataFrame, purchases: DataFrame, checkouts: DataFrame,
                    checkout_lines: DataFrame) -> DataFrame:
    """Every threshold crossing along the ledger, as a latch would see it."""
    return crossings_of(movements(products, purchases, checkouts, checkout_lines), opening_stock(products))


def crossings_of(moves: DataFrame, opening: DataFrame) -> DataFrame:
    """The movements that take a product across its threshold, from an :func:`opening_stock`.

    After each movement low = balance ≤ threshold.  The latch starts at the
    stored low_stock (NULL = false) and follows low, so a crossing is a
    movement whose low differs from the low before it: the balance before a
    movement is its balance less its delta, and the first movement compares
    with the stored latch.  NULL thresholds never cross.
    """
    led = _running_stock(moves, opening).filter(F.col("threshold").isNotNull())
    low = F.col("balance") <= F.col("threshold")
    before = F.when(F.col("_n") == 1, F.col("_latch0")).otherwise(
        (F.col("balance") - F.col("delta")) <= F.col("threshold"))
    return (led.filter(low != before)
            .select("product_id", "ts", "kind", "source_id", "balance",
                    F.when(low, "turned_low").otherwise("recovered").alias("transition")))


def purchase_expenses(purchases: DataFrame, products: DataFrame, user_id: int | None) -> DataFrame:
    """Each delivery of a known product booked as an active expense of its total cost."""
    ids = products.select(F.col("id").alias("product_id"))
    got = purchases.filter((F.col("status") == "purchase") & F.col("cartons").isNotNull()
                           & F.col("units_per_carton").isNotNull()).join(ids, "product_id",
                                                                         "left_semi")
    return got.select(
        F.col("id").alias("purchase_id"), F.lit(user_id).cast("bigint").alias("user_id"),
        F.format_string("delivery %d of product %d", F.col("id"), F.col("product_id"))
        .alias("reason"),
        line_amount(delivered_units(), F.col("unit_cost")).cast(TOTAL_TYPE).alias("amount"),
        F.lit("active").alias("status"), "created_at")


def cost_changes(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Deliveries priced above or below the catalogue unit cost, with the direction."""
    costs = products.select(F.col("id").alias("product_id"),
                            F.col("unit_cost_price").alias("old_cost"))
    j = purchases.filter(F.col("status") == "purchase").join(costs, "product_id")
    return j.filter(F.col("unit_cost") != F.col("old_cost")).select(
        F.col("id").alias("purchase_id"), "product_id", "old_cost",
        F.col("unit_cost").alias("new_cost"),
        F.when(F.col("unit_cost") > F.col("old_cost"), "increase").otherwise("decrease")
        .alias("direction"))


def stock_transitions(products: DataFrame) -> DataFrame:
    """Products whose low state (quantity ≤ threshold) differs from their latch.

    transition is turned_low or recovered; low_stock is the new latch.
    """
    low = F.col("quantity") <= F.col("threshold")
    latch = F.coalesce(F.col("low_stock"), F.lit(False))
    return (products.filter(F.col("threshold").isNotNull() & (low != latch))
            .select("id", "name", "quantity", "threshold",
                    F.when(low, "turned_low").otherwise("recovered").alias("transition"),
                    low.alias("low_stock")))


def moved_stock(products: DataFrame, moves: DataFrame) -> DataFrame:
    """The products table with the sum of each product's ``delta`` (product_id, delta) added to its stock.

    A stock beyond the range of the column stays at the end of that range.
    """
    sums = moves.groupBy(F.col("product_id").alias("id")).agg(F.sum(F.col("delta").cast("decimal(20,0)")).alias("_d"))
    stock = F.least(F.greatest(F.col("quantity") + F.coalesce("_d", F.lit(0)), F.lit(-2**31)), F.lit(2**31 - 1))
    return products.join(sums, "id", "left").withColumn("quantity", stock.cast("int")).select(*products.columns)


def flip_latches(products: DataFrame, transitions: DataFrame) -> DataFrame:
    """The products table with the latch of every transitioned product flipped."""
    flips = transitions.select("id", F.col("low_stock").alias("_new"))
    return (products.join(flips, "id", "left")
            .withColumn("low_stock", F.coalesce("_new", "low_stock")).drop("_new")
            .select(*products.columns))


def line_totals(checkout_lines: DataFrame) -> DataFrame:
    """Every checkout line plus total_price = quantity × selling_price."""
    return generated_columns(checkout_lines, "checkout_lines")


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """id, status, quantity = cartons × units_per_carton, total_cost = quantity × unit_cost."""
    return generated_columns(purchases, "purchases").select("id", "status", "quantity", "total_cost")


def reverse_purchases(form_posts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Reversal requests turned into reverse rows inheriting the original delivery.

    Accepted when the body is a JSON object, purchase_id names a purchase
    row, and cartons and units_per_carton are integers ≥ 1; there is no cap.
    """
    reqs = form_posts.filter(F.col("form") == "reversal").select(
        "post_id", "posted_at", is_object("body").alias("_whole"),
        integer_of(field("body", "purchase_id")).alias("purchase_id"),
        integer_of(field("body", "cartons")).alias("_cartons"),
        integer_of(field("body", "units_per_carton")).alias("_upc"))
    orig = purchases.filter(F.col("status") == "purchase").select(
        F.col("id").alias("purchase_id"), F.col("product_id").alias("_product_id"),
        F.col("supplier_id").alias("_supplier_id"), F.col("unit_cost").alias("_unit_cost"),
        F.lit(True).alias("_found"))
    j = reqs.join(orig, "purchase_id", "left")
    ok = (F.col("_whole") & F.coalesce(F.col("_found"), F.lit(False)) & (F.col("_cartons") >= 1)
          & (F.col("_upc") >= 1) & (F.col("_cartons") <= 2147483647)
          & (F.col("_upc") <= 2147483647))
    ok = F.coalesce(ok, F.lit(False))
    return j.select(
        "post_id", "purchase_id", ok.alias("accepted"),
        F.when(ok, F.col("_product_id")).alias("product_id"),
        F.when(ok, F.col("_supplier_id")).alias("supplier_id"),
        F.when(ok, F.col("_cartons")).cast("int").alias("cartons"),
        F.when(ok, F.col("_upc")).cast("int").alias("units_per_carton"),
        F.when(ok, F.col("_unit_cost")).alias("unit_cost"),
        F.when(ok, F.col("_cartons") * F.col("_upc")).cast("bigint").alias("units"),
        F.when(ok, F.col("posted_at")).alias("created_at"))


def reversal_rows(reversals: DataFrame, purchases: DataFrame) -> DataFrame:
    """New purchases rows (status reverse, positive cartons) for accepted reversals."""
    acc = reversals.filter("accepted")
    numbered = next_ids(acc, purchases, ["created_at", "post_id"], out="id")
    return numbered.select(
        "id", "product_id", "supplier_id", "cartons", "units_per_carton", "unit_cost",
        F.format_string("reversal of purchase %d", F.col("purchase_id")).alias("note"),
        F.lit("reverse").alias("status"), "created_at")


def current_stock(products: DataFrame, purchases: DataFrame, checkouts: DataFrame,
                  checkout_lines: DataFrame) -> DataFrame:
    """id, quantity: stored stock plus deliveries, less reversals and units sold."""
    moves = movements(products, purchases, checkouts, checkout_lines).select("product_id", "delta")
    return _apply_delta(products, moves)
