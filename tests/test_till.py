import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.operators import carts, checkout
from tillhouse.plans import till

from tests.conftest import assert_matches_sql, duck_for, rows

D = Decimal

CASES = [
    ("replay_carts", till.REPLAY_CARTS_SQL),
    ("cart_totals", till.CART_TOTALS_SQL),
    ("stock_check", till.STOCK_CHECK_SQL),
    ("price_lines", till.PRICE_LINES_SQL),
    ("match_promos", till.MATCH_PROMOS_SQL),
    ("apply_discounts", till.APPLY_DISCOUNTS_SQL),
    ("number_lines", till.NUMBER_LINES_SQL),
    ("settle_payments", till.SETTLE_PAYMENTS_SQL),
    ("post_checkouts", till.POST_CHECKOUTS_SQL),
    ("post_sales", till.POST_SALES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_till_job_matches_sql(spark, folder, duck, name, sql):
    assert_matches_sql(getattr(till, name)(spark, folder), duck, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_till_job_matches_sql_on_odd_rows(spark, odd_folder, name, sql):
    assert_matches_sql(getattr(till, name)(spark, odd_folder), duck_for(odd_folder), sql)


EV = ("cart_id bigint, seq bigint, ts timestamp_ntz, user_id bigint, op string, target_seq bigint, "
      "product_id bigint, quantity int, apply_to string, payment_method string, "
      "amount_received decimal(10,2)")


def ev(cart, seq, op, target=None, product=None, qty=None, apply_to=None, method=None, amount=None,
       day=2):
    return (cart, seq, datetime(2025, 3, day, 10, 0, seq), 7, op, target, product, qty, apply_to,
            method, None if amount is None else D(amount))


def test_replay_rules(spark):
    events = spark.createDataFrame([
        ev(1, 1, "add", product=1, qty=2, apply_to="unit"),
        ev(1, 2, "add", product=1, qty=2, apply_to="unit"),   # adds never merge
        ev(1, 3, "remove", target=1),
        ev(1, 3, "remove", target=1),                          # re-delivered copy
        ev(1, 4, "remove", target=9),                          # points at no add
        ev(2, 1, "add", product=1, qty=1, apply_to="unit"),
        ev(2, 2, "clear"),
        ev(2, 3, "remove", target=1),                          # add is before the reset
        ev(2, 4, "add", product=2, qty=0, apply_to="carton"),
        ev(3, 1, "remove", target=2),                          # remove before its add
        ev(3, 2, "add", product=1, qty=1, apply_to="unit"),
        ev(4, 1, "add", product=1, qty=1, apply_to="unit"),
        ev(4, 2, "checkout", method="cash", amount="100"),
    ], EV)
    got = sorted((r["cart_id"], r["line_seq"]) for r in rows(carts.replay_carts(events)))
    assert got == [(1, 2), (2, 4), (3, 2)]
    nums = {(r["cart_id"], r["line_seq"]): r["line_no"] for r in rows(carts.number_lines(carts.replay_carts(events)))}
    assert nums == {(1, 2): 1, (2, 4): 1, (3, 2): 1}


def _products(spark):
    return spark.createDataFrame(
        [(1, "cola", "c.jpg", 12, D("60"), D("84"), D("5"), D("8"), 30),
         (2, "chips", None, None, D("30"), D("25"), D("3"), D("2.50"), 5)],
        "id bigint, name string, image string, unit_per_carton int, carton_cost_price decimal(10,2), "
        "carton_selling_price decimal(10,2), unit_cost_price decimal(10,2), "
        "unit_selling_price decimal(10,2), quantity int")


def _promos(spark, rows_):
    return spark.createDataFrame(rows_, "id bigint, product_id bigint, discount_type string, "
                                 "applies_to string, discount_value decimal(10,2), start_at timestamp_ntz, "
                                 "end_at timestamp_ntz, status boolean")


def test_stock_check_boundaries(spark):
    events = spark.createDataFrame([
        ev(1, 1, "add", product=1, qty=30, apply_to="unit"), ev(1, 2, "add", product=1, qty=31, apply_to="unit"),
        ev(1, 3, "add", product=1, qty=2, apply_to="carton"), ev(1, 4, "add", product=1, qty=3, apply_to="carton"),
        ev(1, 5, "add", product=3, qty=1, apply_to="unit"), ev(1, 6, "add", product=2, qty=5, apply_to="carton")], EV)
    got = {r["line_seq"]: r["verdict"] for r in rows(carts.stock_check(carts.replay_carts(events), _products(spark)))}
    assert got == {1: "ok", 2: "insufficient", 3: "ok", 4: "insufficient", 5: "unknown_product", 6: "ok"}


def test_promo_day_rule_and_discounts(spark):
    events = spark.createDataFrame([
        ev(1, 1, "add", product=1, qty=1, apply_to="unit", day=1),
        ev(1, 2, "add", product=1, qty=1, apply_to="unit", day=3),
        ev(1, 3, "add", product=1, qty=1, apply_to="carton", day=3)], EV)
    promos = _promos(spark, [
        (5, 1, "percent", "unit", D("12.5"), datetime(2025, 3, 1, 9), datetime(2025, 3, 3, 9), True),
        (6, 1, "fiat", "both", D("3"), datetime(2025, 3, 1, 9), datetime(2025, 3, 3, 9), True),
        (4, 1, "fiat", "unit", D("1"), datetime(2025, 1, 1), datetime(2026, 1, 1), False)])
    lines = carts.replay_carts(events)
    got = {r["line_seq"]: r["promo_id"] for r in rows(carts.match_promos(lines, promos))}
    assert got == {1: None, 2: 5, 3: 6}
    disc = {r["line_seq"]: r["net_price"] for r in rows(carts.apply_discounts(carts.price_lines(lines, _products(spark)), promos))}
    assert disc == {1: D("8.00"), 2: D("7.00"), 3: D("81.00")}
    assert rows(spark.range(1).select(
        carts.net_price(carts.F.lit(D("8")), carts.F.lit("fiat"), carts.F.lit(D("9"))).alias("p")))[0]["p"] == D("0.00")


def test_settle_payment_verdicts(spark):
    events = spark.createDataFrame([
        ev(1, 1, "add", product=2, qty=4, apply_to="unit"),
        ev(1, 2, "checkout", method="cash", amount="10"),      # total 10, change 0
        ev(1, 3, "add", product=2, qty=4, apply_to="unit"),
        ev(1, 4, "checkout", method="pos", amount="9.99"),     # underpaid
        ev(1, 5, "checkout", method="cash", amount="5"),       # empty cart
        ev(2, 1, "add", product=2, qty=1, apply_to="unit"),
        ev(2, 2, "checkout", method="POS", amount="5"),        # unsupported
        ev(2, 3, "add", product=2, qty=1, apply_to="unit"),
        ev(2, 4, "checkout", method=None, amount="5"),         # no method
        ev(3, 1, "add", product=2, qty=6, apply_to="unit"),    # fails stock check
        ev(3, 2, "checkout", method="cash", amount="5"),
    ], EV)
    promos = _promos(spark, [])
    got = {(r["cart_id"], r["checkout_seq"]): (r["verdict"], r["total"], r["change_given"])
           for r in rows(checkout.settle_payments(events, _products(spark), promos))}
    assert got == {(1, 2): ("accepted", D("10.00"), D("0.00")), (1, 4): ("underpaid", D("10.00"), None),
                   (1, 5): ("empty_cart", D("0.00"), None), (2, 2): ("unsupported_method", D("2.50"), None),
                   (2, 4): ("no_method", D("2.50"), None), (3, 2): ("empty_cart", D("0.00"), None)}


def test_post_sales_law_and_pack_restore_round_trip(spark, folder):
    posted = till.post_checkouts(spark, folder)
    sales = till.post_sales(spark, folder)
    per_sale = {r["sale_id"]: r["t"] for r in rows(sales.groupBy("sale_id").agg(carts.F.sum("line_total").alias("t")))}
    heads = {r["sale_id"]: r["total"] for r in rows(posted.filter("verdict = 'accepted'"))}
    assert per_sale == heads
    packed = till.pack_held_carts(spark, folder)
    as_holds = packed.select(carts.F.col("hold_seq").alias("id"), "cart_products").filter("cart_id = cart_id")
    restored = carts.restore_carts(as_holds.withColumnRenamed("id", "id"))
    n_elems = sum(len(json.loads(r["cart_products"])) for r in rows(packed))
    assert restored.count() == n_elems


def test_restore_examples(spark):
    # made-up held carts for the test, including deliberately cut-off and non-array JSON
    holds = spark.createDataFrame([
        (1, '[{"id": 1, "productId": 7, "name": "a \\"b\\"", "quantity": "2", "applyto": "unit", '
            '"cost": "1.50", "price": "2.00", "promoId": null, "totalcost": 4.0}, 5, '
            '{"id": 2, "productId": 8, "quantity": 2, "cost": "x"}]'),
        (2, "[]"), (3, None), (4, '[{"id": 1, "productId": 7'), (5, '{"productId": 1}')],
        "id bigint, cart_products string")
    got = rows(carts.restore_carts(holds))
    assert [(r["hold_id"], r["line_no"], r["product_id"], r["quantity"], r["cost"]) for r in got] == [
        (1, 1, 7, 2, D("1.50")), (1, 3, 8, 2, None)]
    assert got[0]["name"] == 'a "b"'


def test_restore_carts_matches_sql(spark, folder, duck, odd_folder):
    assert_matches_sql(till.restore_carts(spark, folder), duck, till.RESTORE_CARTS_SQL)
    assert_matches_sql(till.restore_carts(spark, odd_folder), duck_for(odd_folder), till.RESTORE_CARTS_SQL)


def test_pack_then_restore_gives_back_the_lines(spark, folder):
    from pyspark.sql import functions as F
    t = till.ShopTables(spark, folder)
    packed = carts.pack_held_carts(t.cart_events, t.products)
    lines, holds = carts.lines_closed_by(t.cart_events, ("hold",))
    priced = carts.price_lines(lines, t.products)
    want = {}
    for r in rows(priced):
        want.setdefault((r["cart_id"], r["reset_seq"]), []).append(
            (r["line_seq"], r["product_id"], r["product_name"], r["quantity"], r["apply_to"], r["cost"], r["price"]))
    want = {k: [v[1:] for v in sorted(vs)] for k, vs in want.items()}
    # give every hold a distinct id as a held cart would have
    as_held = packed.select((F.col("cart_id") * 100000 + F.col("hold_seq")).alias("id"), "cart_products")
    got = {}
    for r in rows(carts.restore_carts(as_held)):
        got.setdefault(r["hold_id"], []).append(
            (r["line_no"], r["product_id"], r["name"], r["quantity"], r["apply_to"], r["cost"], r["price"]))
    got = {divmod(k, 100000): [v[1:] for v in sorted(vs)] for k, vs in got.items()}
    assert got == want and want
    empty = packed.filter(F.col("cart_products") == "[]").count()
    assert empty == holds.count() - len(want)


def test_a_line_meets_one_row_of_promotions(spark):
    lines = spark.range(1000).select(
        F.lit(1).cast("bigint").alias("cart_id"), F.col("id").alias("line_seq"), F.lit(1).cast("bigint").alias("product_id"),
        F.lit("unit").alias("apply_to"), F.lit("2025-03-05 10:00:00").cast("timestamp_ntz").alias("ts"))
    promos = _promos(spark, [(i, 1, "percent", "both" if i % 2 else "unit", D("5"), datetime(2025, 1, 1),
                              datetime(9999, 12, 31), True) for i in range(1, 201)])
    matched = carts.match_promos(lines, promos)
    assert matched.where("promo_id = 1").count() == 1000
    assert carts.daily_promos(promos, lines.agg(F.expr("struct(date(min(ts)) as first, date(max(ts)) as last)")).scalar()).count() == 1
