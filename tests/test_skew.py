"""Hot keys: one cart and one product far larger than the chunks the jobs split them into.

The jobs cut each key's history into chunks (seq blocks of carts, hours of a
product's movements) so that a hot key is spread over many tasks; these tests
cross many chunk boundaries and compare with a plain sequential replay.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tillhouse.operators import carts, inventory

from tests.conftest import rows

EV = ("cart_id bigint, seq bigint, ts timestamp_ntz, user_id bigint, op string, target_seq bigint, "
      "product_id bigint, quantity int, apply_to string, payment_method string, "
      "amount_received decimal(10,2)")


def _events(n, seed=7):
    rng = random.Random(seed)
    start = datetime(2025, 1, 1)
    out = []
    for cart in (1, 2):
        size = n if cart == 1 else 30
        for seq in range(1, size + 1):
            r = rng.random()
            if r < 0.6 or seq == 1:
                e = (cart, seq, "add", None, rng.randint(1, 3), rng.randint(0, 3), rng.choice(["unit", "carton", None]))
            elif r < 0.85:
                e = (cart, seq, "remove", rng.randint(1, seq + 2), None, None, None)
            elif r < 0.92:
                e = (cart, seq, "clear", None, None, None, None)
            elif r < 0.96:
                e = (cart, seq, "hold", None, None, None, None)
            else:
                e = (cart, seq, "checkout", None, None, None, None)
            c, s, op, tgt, pid, q, ap = e
            out.append((c, s, start + timedelta(seconds=s), 9, op, tgt, pid, q, ap,
                        "cash" if op == "checkout" else None,
                        Decimal("1000") if op == "checkout" else None))
    dupes = [e for e in out if e[1] % 97 == 0]
    return out + dupes


def _brute(events):
    by_cart = {}
    for e in sorted(set(events), key=lambda e: (e[0], e[1])):
        lines = by_cart.setdefault(e[0], {})
        op = e[4]
        if op == "add":
            lines[e[1]] = e
        elif op == "remove" and e[5] in lines and e[5] < e[1]:
            del lines[e[5]]
        elif op in ("clear", "hold", "checkout"):
            lines.clear()
    return {(c, s) for c, lines in by_cart.items() for s in lines}


def test_hot_cart_replay_across_chunks(spark):
    events = _events(5000)
    df = spark.createDataFrame(events, EV)
    got = rows(carts.replay_carts(df))
    assert {(r["cart_id"], r["line_seq"]) for r in got} == _brute(events)
    numbered = rows(carts.number_lines(carts.replay_carts(df)))
    for cart in (1, 2):
        seqs = sorted(r["line_seq"] for r in numbered if r["cart_id"] == cart)
        nums = {r["line_seq"]: r["line_no"] for r in numbered if r["cart_id"] == cart}
        assert [nums[s] for s in seqs] == list(range(1, len(seqs) + 1))


def test_hot_product_ledger_across_hours(spark):
    rng = random.Random(3)
    products = spark.createDataFrame([(1, 50, 6, 10, False), (2, 5, 1, None, None)],
                                     "id bigint, quantity int, unit_per_carton int, threshold int, low_stock boolean")
    base = datetime(2025, 1, 1)
    purchases = [(i, 1, 1, rng.randint(1, 5), 6, Decimal("1"), None, rng.choice(["purchase", "reverse"]),
                  base + timedelta(minutes=37 * i)) for i in range(1, 400)]
    pur = spark.createDataFrame(purchases, "id bigint, product_id bigint, supplier_id bigint, cartons int, "
                                "units_per_carton int, unit_cost decimal(10,2), note string, status string, "
                                "created_at timestamp_ntz")
    heads = spark.createDataFrame([(i, base + timedelta(minutes=23 * i)) for i in range(1, 600)],
                                  "id bigint, created_at timestamp_ntz")
    lines = spark.createDataFrame([(i, i, 1 if i % 5 else 2, rng.randint(1, 4), rng.choice(["unit", "carton"]))
                                   for i in range(1, 600)],
                                  "id bigint, sale_id bigint, product_id bigint, quantity int, apply_to string")
    ledger = rows(inventory.stock_ledger(products, pur, heads, lines))
    by_product = {}
    for r in sorted(ledger, key=lambda r: (r["product_id"], r["ts"], r["kind"], r["source_id"])):
        by_product.setdefault(r["product_id"], []).append(r)
    opening = {1: 50, 2: 5}
    for pid, rs in by_product.items():
        bal = opening[pid]
        for r in rs:
            bal += r["delta"]
            assert r["balance"] == bal
    crossings = rows(inventory.stock_crossings(products, pur, heads, lines))
    latch, want = False, []
    for r in by_product[1]:
        low = r["balance"] <= 10
        if low != latch:
            want.append((r["kind"], r["source_id"]))
            latch = low
    assert sorted((r["kind"], r["source_id"]) for r in crossings) == sorted(want) and want


def test_rank_with_one_hot_timestamp(spark):
    from tillhouse.functions.keys import rank_in_order
    at = datetime(2025, 1, 1, 9, 0)
    # most rows share one moment: the rank must still follow post_id and be dense
    rows_ = [(i, at) for i in range(5000)] + [(5000 + i, at + timedelta(minutes=i)) for i in range(1, 50)]
    random.Random(1).shuffle(rows_)
    df = spark.createDataFrame(rows_, "post_id bigint, posted_at timestamp_ntz").repartition(7)
    got = sorted((r["posted_at"], r["post_id"], r["rank"]) for r in rows(rank_in_order(df, ["posted_at", "post_id"])))
    assert [g[2] for g in got] == list(range(1, len(rows_) + 1))


def test_ledger_order_ignores_session_zone(spark):
    # wall-clock times around a daylight-saving gap in New York, made up for the test
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        products = spark.createDataFrame([(1, 10, 1, 3, False)], "id bigint, quantity int, unit_per_carton int, "
                                         "threshold int, low_stock boolean")
        times = [datetime(2025, 3, 9, 1, 59), datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 15)]
        pur = spark.createDataFrame([(i + 1, 1, 1, c, 1, Decimal("1"), None, s, t) for i, (c, s, t) in
                                     enumerate([(4, "reverse", times[0]), (5, "reverse", times[1]),
                                                (9, "purchase", times[2])])],
                                    "id bigint, product_id bigint, supplier_id bigint, cartons int, "
                                    "units_per_carton int, unit_cost decimal(10,2), note string, status string, "
                                    "created_at timestamp_ntz")
        heads = spark.createDataFrame([], "id bigint, created_at timestamp_ntz")
        lines = spark.createDataFrame([], "id bigint, sale_id bigint, product_id bigint, quantity int, apply_to string")
        got = sorted((r["ts"], r["balance"]) for r in rows(inventory.stock_ledger(products, pur, heads, lines)))
        assert [b for _, b in got] == [6, 1, 10]
        cross = sorted(r["transition"] for r in rows(inventory.stock_crossings(products, pur, heads, lines)))
        assert cross == ["recovered", "turned_low"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
