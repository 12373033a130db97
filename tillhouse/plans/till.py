"""Till jobs: open carts, stock checks, pricing, promotions, payments and posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import next_ids
from tillhouse.operators import carts, checkout, inventory
from tillhouse.sources import ShopTables, read_if_written, write_table

# Deduplicated events and the open lines: adds after the cart's last reset,
# not removed by a later remove.
_EVENTS = """
e AS (SELECT DISTINCT cart_id, seq, ts, user_id, op, target_seq, product_id, quantity, apply_to,
                      payment_method, amount_received FROM cart_events)"""

REPLAY_CARTS_SQL = f"""
WITH {_EVENTS},
lr AS (SELECT cart_id, MAX(seq) AS r FROM e WHERE op IN ('clear', 'hold', 'checkout') GROUP BY cart_id)
SELECT a.cart_id, a.seq AS line_seq, a.user_id, a.ts, a.product_id, a.quantity, a.apply_to
FROM e a LEFT JOIN lr ON a.cart_id = lr.cart_id
WHERE a.op = 'add' AND a.seq > COALESCE(lr.r, 0)
  AND NOT EXISTS (SELECT 1 FROM e m WHERE m.cart_id = a.cart_id AND m.op = 'remove'
                  AND m.target_seq = a.seq AND m.seq > a.seq)
"""

_LINES = f"lines AS ({REPLAY_CARTS_SQL})"

CART_TOTALS_SQL = f"""
WITH {_LINES}
SELECT l.cart_id, COUNT(*) AS line_count,
       CAST(SUM(l.quantity * CASE WHEN l.apply_to = 'carton' THEN p.carton_selling_price
                                  ELSE p.unit_selling_price END) AS DECIMAL(20,2)) AS subtotal,
       list(p.name ORDER BY l.line_seq) AS names
FROM lines l JOIN products p ON l.product_id = p.id GROUP BY l.cart_id
"""

STOCK_CHECK_SQL = f"""
WITH {_LINES},
k AS (SELECT l.cart_id, l.line_seq, l.product_id, p.id AS pid, p.quantity AS on_hand,
             CASE WHEN p.id IS NOT NULL THEN
               CASE WHEN l.apply_to = 'carton' THEN CAST(l.quantity AS BIGINT) * COALESCE(p.unit_per_carton, 1)
                    ELSE CAST(l.quantity AS BIGINT) END END AS needed_units
      FROM lines l LEFT JOIN products p ON l.product_id = p.id)
SELECT cart_id, line_seq, product_id, needed_units, on_hand,
       CASE WHEN pid IS NULL THEN 'unknown_product' WHEN needed_units > on_hand THEN 'insufficient'
            ELSE 'ok' END AS verdict
FROM k
"""

PRICE_LINES_SQL = f"""
WITH {_LINES}
SELECT l.cart_id, l.line_seq, l.product_id, l.quantity, l.apply_to,
       CASE WHEN l.apply_to = 'carton' THEN p.carton_cost_price ELSE p.unit_cost_price END AS cost,
       CASE WHEN l.apply_to = 'carton' THEN p.carton_selling_price ELSE p.unit_selling_price END AS price,
       CAST(l.quantity * CASE WHEN l.apply_to = 'carton' THEN p.carton_selling_price
                              ELSE p.unit_selling_price END AS DECIMAL(20,2)) AS line_total
FROM lines l JOIN products p ON l.product_id = p.id
"""


def _promo_hits(lines: str) -> str:
    return f"""
hits AS (SELECT l.cart_id, l.line_seq, MIN(m.id) AS pid
         FROM {lines} l JOIN product_promos m
           ON m.product_id = l.product_id AND m.status
          AND (m.applies_to = l.apply_to OR m.applies_to = 'both')
          AND m.start_at <= CAST(CAST(l.ts AS DATE) AS TIMESTAMP)
          AND m.end_at >= CAST(CAST(l.ts AS DATE) AS TIMESTAMP)
         GROUP BY 1, 2)"""


MATCH_PROMOS_SQL = f"""
WITH {_LINES}, {_promo_hits('lines')}
SELECT l.cart_id, l.line_seq, l.product_id, h.pid AS promo_id, m.discount_type, m.discount_value
FROM lines l LEFT JOIN hits h ON h.cart_id = l.cart_id AND h.line_seq = l.line_seq
LEFT JOIN product_promos m ON m.id = h.pid
"""

_NET = """CAST(GREATEST(CASE WHEN m.discount_type = 'percent'
                        THEN ROUND(x.price * (1 - m.discount_value * 0.01), 2)
                      WHEN m.discount_type = 'fiat' THEN x.price - m.discount_value
                      ELSE x.price END, 0) AS DECIMAL(10,2))"""

APPLY_DISCOUNTS_SQL = f"""
WITH {_LINES},
priced AS (SELECT l.cart_id, l.line_seq, l.product_id, l.quantity, l.apply_to, l.ts,
                  CASE WHEN l.apply_to = 'carton' THEN p.carton_selling_price
                       ELSE p.unit_selling_price END AS price
           FROM lines l JOIN products p ON l.product_id = p.id), {_promo_hits('priced')}
SELECT x.cart_id, x.line_seq, x.price, h.pid AS promo_id, {_NET} AS net_price,
       CAST(x.quantity * {_NET} AS DECIMAL(20,2)) AS line_total
FROM priced x LEFT JOIN hits h ON h.cart_id = x.cart_id AND h.line_seq = x.line_seq
LEFT JOIN product_promos m ON m.id = h.pid
"""

NUMBER_LINES_SQL = f"""
WITH {_LINES}
SELECT cart_id, line_seq, CAST(ROW_NUMBER() OVER (PARTITION BY cart_id ORDER BY line_seq) AS INTEGER) AS line_no
FROM lines
"""

# Lines of each checkout: adds after the reset before it and before it, not
# removed in between, passing the stock check, priced and discounted.
_CHECKOUT_LINES = f"""
{_EVENTS},
c AS (SELECT e.*, (SELECT MAX(r.seq) FROM e r WHERE r.cart_id = e.cart_id
                    AND r.op IN ('clear', 'hold', 'checkout') AND r.seq < e.seq) AS prev
      FROM e WHERE op = 'checkout'),
cl AS (SELECT c.cart_id, c.seq AS cseq, a.seq AS line_seq, a.product_id, a.quantity, a.apply_to, a.ts
       FROM c JOIN e a ON a.cart_id = c.cart_id AND a.op = 'add' AND a.seq > COALESCE(c.prev, 0)
                      AND a.seq < c.seq
       WHERE NOT EXISTS (SELECT 1 FROM e m WHERE m.cart_id = a.cart_id AND m.op = 'remove'
                         AND m.target_seq = a.seq AND m.seq > a.seq AND m.seq < c.seq)),
ok AS (SELECT cl.*,
              CASE WHEN cl.apply_to = 'carton' THEN p.carton_cost_price ELSE p.unit_cost_price END AS cost,
              CASE WHEN cl.apply_to = 'carton' THEN p.carton_selling_price ELSE p.unit_selling_price END AS price
       FROM cl JOIN products p ON cl.product_id = p.id
       WHERE NOT COALESCE((CASE WHEN cl.apply_to = 'carton'
                                THEN CAST(cl.quantity AS BIGINT) * COALESCE(p.unit_per_carton, 1)
                                ELSE cl.quantity END) > p.quantity, false)),
okh AS (SELECT ok.cart_id, ok.cseq, ok.line_seq, MIN(m.id) AS pid
        FROM ok JOIN product_promos m
          ON m.product_id = ok.product_id AND m.status
         AND (m.applies_to = ok.apply_to OR m.applies_to = 'both')
         AND m.start_at <= CAST(CAST(ok.ts AS DATE) AS TIMESTAMP)
         AND m.end_at >= CAST(CAST(ok.ts AS DATE) AS TIMESTAMP)
        GROUP BY 1, 2, 3),
sold AS (SELECT x.*, {_NET} AS net_price, CAST(x.quantity * {_NET} AS DECIMAL(20,2)) AS line_total
         FROM ok x LEFT JOIN okh h ON h.cart_id = x.cart_id AND h.cseq = x.cseq AND h.line_seq = x.line_seq
         LEFT JOIN product_promos m ON m.id = h.pid),
tot AS (SELECT cart_id, cseq, COUNT(*) AS n, SUM(line_total) AS total FROM sold GROUP BY 1, 2),
judged AS (
  SELECT c.cart_id, c.seq AS checkout_seq, c.user_id, c.ts, c.payment_method, c.amount_received,
         CAST(COALESCE(t.total, 0) AS DECIMAL(20,2)) AS total,
         CASE WHEN c.payment_method IS NULL OR c.payment_method = '' THEN 'no_method'
              WHEN COALESCE(t.n, 0) = 0 THEN 'empty_cart'
              WHEN c.payment_method NOT IN ('cash', 'pos', 'transfer') THEN 'unsupported_method'
              WHEN c.amount_received IS NULL OR c.amount_received < COALESCE(t.total, 0) THEN 'underpaid'
              ELSE 'accepted' END AS verdict
  FROM c LEFT JOIN tot t ON t.cart_id = c.cart_id AND t.cseq = c.seq),
numbered AS (
  SELECT j.*, CASE WHEN verdict = 'accepted' THEN (SELECT MAX(id) FROM checkouts)
              + ROW_NUMBER() OVER (PARTITION BY verdict = 'accepted' ORDER BY ts, cart_id, checkout_seq) END AS sale_id
  FROM judged j)"""

SETTLE_PAYMENTS_SQL = f"""
WITH {_CHECKOUT_LINES}
SELECT cart_id, checkout_seq, total, payment_method, amount_received, verdict,
       CAST(CASE WHEN verdict = 'accepted' THEN amount_received - total END AS DECIMAL(20,2)) AS change_given,
       'walk-in' AS customer_type
FROM judged
"""

POST_CHECKOUTS_SQL = f"""
WITH {_CHECKOUT_LINES}
SELECT cart_id, checkout_seq, user_id, verdict, sale_id, total,
       CAST(CASE WHEN verdict = 'accepted' THEN amount_received END AS DECIMAL(20,2)) AS paid_amount,
       CAST(CASE WHEN verdict = 'accepted' THEN amount_received - total END AS DECIMAL(20,2)) AS change_given,
       ts AS created_at
FROM numbered
"""

POST_SALES_SQL = f"""
WITH {_CHECKOUT_LINES}
SELECT n.sale_id, s.line_seq, s.product_id, s.quantity, s.apply_to, s.cost AS cost_price,
       s.net_price AS selling_price, s.line_total
FROM sold s JOIN numbered n ON n.cart_id = s.cart_id AND n.checkout_seq = s.cseq
WHERE n.verdict = 'accepted'
"""


_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

RESTORE_CARTS_SQL = f"""
WITH h AS (SELECT id, cart_products AS cp FROM hold_carts
           WHERE json_valid(cart_products) AND json_type(cart_products::JSON) = 'ARRAY'),
e AS (SELECT id, i, json_extract(cp, '$[' || i || ']') AS el
      FROM h, range(CAST(json_array_length(cp::JSON) AS BIGINT)) t(i)),
f AS (SELECT id, i, json_extract_string(el, '$.productId') AS pid, json_extract_string(el, '$.name') AS name,
             json_extract_string(el, '$.quantity') AS q, json_extract_string(el, '$.applyto') AS apply_to,
             json_extract_string(el, '$.cost') AS c, json_extract_string(el, '$.price') AS p
      FROM e WHERE json_type(el) = 'OBJECT')
SELECT id AS hold_id, CAST(i + 1 AS INTEGER) AS line_no,
       CASE WHEN regexp_full_match(pid, '[+-]?[0-9]+') THEN TRY_CAST(pid AS BIGINT) END AS product_id,
       name,
       CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS quantity,
       apply_to,
       CASE WHEN regexp_full_match(c, '{_NUM}') THEN TRY_CAST(c AS DECIMAL(10,2)) END AS cost,
       CASE WHEN regexp_full_match(p, '{_NUM}') THEN TRY_CAST(p AS DECIMAL(10,2)) END AS price
FROM f
"""


def replay_carts(spark: SparkSession, folder: str) -> DataFrame:
    return carts.replay_carts(ShopTables(spark, folder).cart_events)


def cart_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return carts.cart_totals(carts.replay_carts(t.cart_events), t.products)


def stock_check(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    checked = carts.stock_check(carts.replay_carts(t.cart_events), t.products)
    return checked.select("cart_id", "line_seq", "product_id", "needed_units", "on_hand", "verdict")


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    priced = carts.price_lines(carts.replay_carts(t.cart_events), t.products)
    return priced.select("cart_id", "line_seq", "product_id", "quantity", "apply_to", "cost",
                         "price", "line_total")


def match_promos(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    matched = carts.match_promos(carts.replay_carts(t.cart_events), t.product_promos)
    return matched.select("cart_id", "line_seq", "product_id", "promo_id", "discount_type",
                          "discount_value")


def apply_discounts(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    priced = carts.price_lines(carts.replay_carts(t.cart_events), t.products)
    return carts.apply_discounts(priced, t.product_promos).select(
        "cart_id", "line_seq", "price", "promo_id", "net_price", "line_total")


def number_lines(spark: SparkSession, folder: str) -> DataFrame:
    return carts.number_lines(carts.replay_carts(ShopTables(spark, folder).cart_events))


def settle_payments(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return checkout.settle_payments(t.cart_events, t.products, t.product_promos)


def post_checkouts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Posted checkouts; with ``out`` the new checkouts, checkout_lines and products tables
    and a quarantine of refused checkouts are written there.

    The keys of judged checkouts are written too, and a run over a folder that holds them
    leaves those checkouts out.  So neither a repeated run nor one over the written tables
    posts a checkout twice.
    """
    t = ShopTables(spark, folder)
    before = read_if_written(spark, folder, "judged_checkouts")
    posted, priced = checkout.post_checkouts(t.cart_events, t.products, t.product_promos,
                                             t.checkouts, before)
    if out:
        posted = spark.read.parquet(write_table(posted, out, "posted_checkouts"))
        new_lines = checkout.sale_line_rows(checkout.post_sales(posted, priced), t.checkout_lines)
        write_table(t.checkouts.unionByName(checkout.sale_headers(posted, t.admins)), out, "checkouts")
        write_table(t.checkout_lines.unionByName(new_lines), out, "checkout_lines")
        packs = t.products.select(F.col("id").alias("product_id"), "unit_per_carton")
        sold = new_lines.join(packs, "product_id").select(
            "product_id", (-F.coalesce(inventory.sale_units(), F.lit(0))).alias("delta"))
        write_table(inventory.moved_stock(t.products, sold), out, "products")
        write_table(posted.filter(F.col("verdict") != "accepted"), out, "refused_checkouts")
        keys = posted.select("cart_id", "checkout_seq")
        write_table(keys if before is None else keys.unionByName(before), out, "judged_checkouts")
    return posted.drop("payment_method")


def post_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    posted, priced = checkout.post_checkouts(t.cart_events, t.products, t.product_promos,
                                             t.checkouts)
    return checkout.post_sales(posted, priced)


def pack_held_carts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Held-cart JSON per hold event; with ``out`` the rows are appended to hold_carts there."""
    t = ShopTables(spark, folder)
    packed = carts.pack_held_carts(t.cart_events, t.products)
    if out:
        roles = t.admins.select(F.col("id").alias("user_id"), F.col("role").alias("user_role"))
        rows = next_ids(packed, t.hold_carts, ["created_at", "cart_id", "hold_seq"]).join(
            roles, "user_id", "left").select("id", "user_id", "user_role", "cart_products",
                                             F.lit("hold").alias("status"), "created_at")
        write_table(t.hold_carts.unionByName(rows), out, "hold_carts")
    return packed


def restore_carts(spark: SparkSession, folder: str) -> DataFrame:
    return carts.restore_carts(ShopTables(spark, folder).hold_carts)
