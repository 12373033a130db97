"""Checkout: settle each till checkout's payment and post the accepted ones as sales.

The lines of a checkout are the adds of the segment it closes that were not
removed and that pass the stock check (each line alone against stored stock),
priced at catalogue prices for their measure and then discounted.  The
verdict is the first that applies: ``no_method`` (method NULL or empty),
``empty_cart``, ``unsupported_method`` (not exactly cash, pos or transfer),
``underpaid`` (amount NULL or below the total), else ``accepted``.  The total is
always computed from the lines, never taken from the till.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import next_ids
from tillhouse.functions.lineage import materialize
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.operators import carts

SUPPORTED_METHODS = ("cash", "pos", "transfer")
WALK_IN = "walk-in"


def checkout_lines_priced(cart_events: DataFrame, products: DataFrame,
                          product_promos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(admitted lines with net prices, checkout events) for every checkout event."""
    lines, checkouts = carts.lines_closed_by(cart_events, ("checkout",))
    return admitted_lines(lines, products, product_promos), checkouts


def admitted_lines(lines: DataFrame, products: DataFrame, product_promos: DataFrame) -> DataFrame:
    """The lines (with their ``reset_seq``) that pass the stock check, with net prices."""
    checked = carts.stock_check(lines, products).filter(F.col("verdict") == "ok").select(
        *carts.LINE_COLUMNS, "reset_seq")
    return materialize(carts.apply_discounts(carts.price_lines(checked, products), product_promos))


def judge(checkouts: DataFrame, priced: DataFrame) -> DataFrame:
    """One row per checkout event with its total, line count and verdict."""
    sums = priced.groupBy("cart_id", "reset_seq").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_total").cast(TOTAL_TYPE).alias("total"))
    j = checkouts.join(sums, ["cart_id", "reset_seq"], "left")
    method = F.col("payment_method")
    total = F.coalesce(F.col("total"), F.lit(0).cast(TOTAL_TYPE))
    verdict = (F.when(method.isNull() | (method == ""), "no_method")
               .when(F.coalesce(F.col("line_count"), F.lit(0)) == 0, "empty_cart")
               .when(~method.isin(*SUPPORTED_METHODS), "unsupported_method")
               .when(F.col("amount_received").isNull() | (F.col("amount_received") < total),
                     "underpaid")
               .otherwise("accepted"))
    return j.select("cart_id", F.col("reset_seq").alias("checkout_seq"),
                    F.col("reset_user_id").alias("user_id"), F.col("reset_ts").alias("created_at"),
                    "payment_method", "amount_received", total.alias("total"),
                    verdict.alias("verdict"))


def settle_payments(cart_events: DataFrame, products: DataFrame,
                    product_promos: DataFrame) -> DataFrame:
    """cart_id, checkout_seq, total, payment_method, amount_received, verdict, change_given,
    customer_type for every checkout event."""
    priced, checkouts = checkout_lines_priced(cart_events, products, product_promos)
    judged = judge(checkouts, priced)
    accepted = F.col("verdict") == "accepted"
    return judged.select(
        "cart_id", "checkout_seq", "total", "payment_method", "amount_received", "verdict",
        F.when(accepted, F.col("amount_received") - F.col("total")).cast(TOTAL_TYPE)
        .alias("change_given"),
        F.lit(WALK_IN).alias("customer_type"))


def post_checkouts(cart_events: DataFrame, products: DataFrame, product_promos: DataFrame,
                   checkouts: DataFrame, judged_before: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(posted checkout rows, admitted priced lines).

    Checkouts named by ``judged_before`` (cart_id, checkout_seq) are left out.

    Accepted checkouts get sale_id = largest existing checkout id + their rank
    by (ts, cart_id, seq); refused ones keep NULL sale_id, paid and change.
    """
    priced, events = checkout_lines_priced(cart_events, products, product_promos)
    # priced lines are already checkpointed, so judging again per branch is a small join
    judged = judge(events, priced)
    if judged_before is not None:
        judged = judged.join(judged_before, ["cart_id", "checkout_seq"], "left_anti")
    return posted_rows(judged, checkouts), priced


def posted_rows(judged: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Judged checkouts with the payment and the next sale id of each accepted one."""
    accepted = judged.filter(F.col("verdict") == "accepted")
    numbered = next_ids(accepted.select("cart_id", "checkout_seq", "created_at"), checkouts,
                        ["created_at", "cart_id", "checkout_seq"], out="sale_id")
    posted = judged.join(numbered.select("cart_id", "checkout_seq", "sale_id"),
                         ["cart_id", "checkout_seq"], "left")
    ok = F.col("verdict") == "accepted"
    return posted.select(
        "cart_id", "checkout_seq", "user_id", "verdict", "sale_id", "total",
        F.when(ok, F.col("amount_received")).cast(TOTAL_TYPE).alias("paid_amount"),
        F.when(ok, F.col("amount_received") - F.col("total")).cast(TOTAL_TYPE)
        .alias("change_given"),
        "created_at", "payment_method")


def post_sales(posted: DataFrame, priced: DataFrame) -> DataFrame:
    """Sale lines of accepted checkouts with frozen catalogue cost and net price."""
    sales = posted.filter(F.col("verdict") == "accepted").select(
        "cart_id", F.col("checkout_seq").alias("reset_seq"), "sale_id")
    return priced.join(sales, ["cart_id", "reset_seq"]).select(
        "sale_id", "line_seq", "product_id", "quantity", "apply_to",
        F.col("cost").alias("cost_price"), F.col("net_price").alias("selling_price"),
        "line_total")


def sale_headers(posted: DataFrame, admins: DataFrame) -> DataFrame:
    """New checkouts rows for accepted checkouts, stamped with the cashier's role.

    An amount that its column cannot hold is NULL; the sale's lines have it.
    """
    roles = admins.select(F.col("id").alias("user_id"), F.col("role").alias("user_role"))
    acc = posted.filter(F.col("verdict") == "accepted").join(roles, "user_id", "left")
    return acc.select(
        F.col("sale_id").alias("id"), "user_id", "user_role",
        F.col("total").try_cast("decimal(10,2)").alias("total_amount"), "payment_method",
        F.col("paid_amount").try_cast("decimal(10,2)").alias("paid_amount"),
        F.col("change_given").try_cast("decimal(10,2)").alias("change_given"),
        F.lit(WALK_IN).alias("customer_type"), F.lit("walk-in customer").alias("customer_name"),
        F.lit(None).cast("string").alias("note"), F.lit("completed").alias("status"),
        "created_at")


def sale_line_rows(sold: DataFrame, checkout_lines: DataFrame) -> DataFrame:
    """New checkout_lines rows with the next line ids, in (sale_id, line_seq) order."""
    numbered = next_ids(sold, checkout_lines, ["sale_id", "line_seq"], out="id")
    return numbered.select("id", "sale_id", "product_id", "quantity", "cost_price", "apply_to",
                           "selling_price")
