"""Stock jobs: ledgers, stock after sales and deliveries, reversals, sweeps and timed jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import alerts, inventory, maintenance
from tillhouse.plans import DEFAULT_AS_OF
from tillhouse.sources import ShopTables, write_batch, write_table

_SALE_UNITS = """CASE WHEN l.apply_to = 'unit' THEN CAST(l.quantity AS BIGINT)
     WHEN l.apply_to = 'carton' THEN CAST(l.quantity AS BIGINT) * COALESCE(p.unit_per_carton, 1) END"""

STOCK_LEDGER_SQL = f"""
WITH m AS (
  SELECT u.product_id, u.created_at AS ts, u.status AS kind, u.id AS source_id,
         CASE WHEN u.status = 'purchase' THEN 1 ELSE -1 END
           * CAST(u.cartons AS BIGINT) * u.units_per_carton AS delta
  FROM purchases u
  WHERE u.status IN ('purchase', 'reverse') AND u.cartons IS NOT NULL AND u.units_per_carton IS NOT NULL
    AND u.created_at IS NOT NULL AND u.product_id IN (SELECT id FROM products)
  UNION ALL
  SELECT l.product_id, c.created_at, 'sale', l.id, -({_SALE_UNITS})
  FROM checkout_lines l JOIN checkouts c ON l.sale_id = c.id JOIN products p ON l.product_id = p.id
  WHERE l.apply_to IN ('unit', 'carton') AND c.created_at IS NOT NULL)
SELECT m.product_id, m.ts, m.kind, m.source_id, CAST(m.delta AS BIGINT) AS delta,
       CAST(p.quantity + SUM(m.delta) OVER (PARTITION BY m.product_id ORDER BY m.ts, m.kind, m.source_id
                                            ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM m JOIN products p ON p.id = m.product_id
"""

DEPLETE_STOCK_SQL = f"""
WITH s AS (SELECT l.product_id, SUM(COALESCE({_SALE_UNITS}, 0)) AS units
           FROM checkout_lines l JOIN checkouts c ON l.sale_id = c.id JOIN products p ON l.product_id = p.id
           GROUP BY 1)
SELECT p.id, CAST(p.quantity - COALESCE(s.units, 0) AS BIGINT) AS quantity
FROM products p LEFT JOIN s ON s.product_id = p.id
"""

RECEIVE_PURCHASES_SQL = """
WITH s AS (SELECT product_id, SUM(COALESCE(CAST(cartons AS BIGINT) * units_per_carton, 0)) AS units
           FROM purchases WHERE status = 'purchase' GROUP BY 1)
SELECT p.id, CAST(p.quantity + COALESCE(s.units, 0) AS BIGINT) AS quantity
FROM products p LEFT JOIN s ON s.product_id = p.id
"""

PURCHASE_EXPENSES_SQL = """
SELECT u.id AS purchase_id, CAST({user_id} AS BIGINT) AS user_id,
       'delivery ' || u.id || ' of product ' || u.product_id AS reason,
       CAST(CAST(u.cartons AS BIGINT) * u.units_per_carton * u.unit_cost AS DECIMAL(20,2)) AS amount,
       'active' AS status, u.created_at
FROM purchases u
WHERE u.status = 'purchase' AND u.cartons IS NOT NULL AND u.units_per_carton IS NOT NULL
  AND u.product_id IN (SELECT id FROM products)
"""

COST_CHANGES_SQL = """
SELECT u.id AS purchase_id, u.product_id, p.unit_cost_price AS old_cost, u.unit_cost AS new_cost,
       CASE WHEN u.unit_cost > p.unit_cost_price THEN 'increase' ELSE 'decrease' END AS direction
FROM purchases u JOIN products p ON u.product_id = p.id
WHERE u.status = 'purchase' AND u.unit_cost <> p.unit_cost_price
"""

STOCK_TRANSITIONS_SQL = """
SELECT id, name, quantity, threshold,
       CASE WHEN quantity <= threshold THEN 'turned_low' ELSE 'recovered' END AS transition,
       quantity <= threshold AS low_stock
FROM products
WHERE threshold IS NOT NULL AND (quantity <= threshold) <> COALESCE(low_stock, false)
"""

EXPIRE_PROMOS_SQL = """
SELECT id, product_id, end_at FROM product_promos WHERE status AND end_at <= TIMESTAMP '{as_of}'
"""

PURGE_HELD_CARTS_SQL = """
SELECT * FROM hold_carts
WHERE created_at IS NULL OR created_at >= TIMESTAMP '{as_of}' - INTERVAL 1 DAY
"""

NIGHTLY_MAINTENANCE_SQL = f"""
SELECT 'stock_sweep' AS task, (SELECT COUNT(*) FROM ({STOCK_TRANSITIONS_SQL})) AS affected_rows
UNION ALL
SELECT 'promo_expiry', (SELECT COUNT(*) FROM product_promos WHERE status AND end_at <= TIMESTAMP '{{as_of}}')
UNION ALL
SELECT 'held_cart_purge', (SELECT COUNT(*) FROM hold_carts
                           WHERE created_at < TIMESTAMP '{{as_of}}' - INTERVAL 1 DAY)
"""

LINE_TOTALS_SQL = """
SELECT *, CAST(quantity * selling_price AS DECIMAL(20,2)) AS total_price FROM checkout_lines
"""

PURCHASE_TOTALS_SQL = """
SELECT id, status, CAST(cartons AS BIGINT) * units_per_carton AS quantity,
       CAST(CAST(cartons AS BIGINT) * units_per_carton * unit_cost AS DECIMAL(20,2)) AS total_cost
FROM purchases
"""

REVERSE_PURCHASES_SQL = """
WITH r AS (
  SELECT post_id, posted_at,
         CASE WHEN regexp_full_match({pid}, '[+-]?[0-9]+') THEN TRY_CAST({pid} AS BIGINT) END AS purchase_id,
         CASE WHEN regexp_full_match({ct}, '[+-]?[0-9]+') THEN TRY_CAST({ct} AS BIGINT) END AS c,
         CASE WHEN regexp_full_match({upc}, '[+-]?[0-9]+') THEN TRY_CAST({upc} AS BIGINT) END AS k
  FROM form_posts WHERE form = 'reversal'),
j AS (SELECT r.*, u.product_id, u.supplier_id, u.unit_cost, u.id IS NOT NULL AS found,
             COALESCE(u.id IS NOT NULL AND r.c BETWEEN 1 AND 2147483647
                      AND r.k BETWEEN 1 AND 2147483647, false) AS ok
      FROM r LEFT JOIN (SELECT * FROM purchases WHERE status = 'purchase') u ON u.id = r.purchase_id)
SELECT post_id, purchase_id, ok AS accepted,
       CASE WHEN ok THEN product_id END AS product_id, CASE WHEN ok THEN supplier_id END AS supplier_id,
       CAST(CASE WHEN ok THEN c END AS INTEGER) AS cartons,
       CAST(CASE WHEN ok THEN k END AS INTEGER) AS units_per_carton,
       CASE WHEN ok THEN unit_cost END AS unit_cost, CAST(CASE WHEN ok THEN c * k END AS BIGINT) AS units,
       CASE WHEN ok THEN posted_at END AS created_at
FROM j
"""


STOCK_CROSSINGS_SQL = f"""
WITH ledger AS ({STOCK_LEDGER_SQL}),
x AS (SELECT l.*, COALESCE(p.low_stock, false) AS latch0, l.balance <= p.threshold AS low,
             LAG(l.balance <= p.threshold) OVER (PARTITION BY l.product_id
                                                 ORDER BY l.ts, l.kind, l.source_id) AS prev_low
      FROM ledger l JOIN products p ON p.id = l.product_id WHERE p.threshold IS NOT NULL)
SELECT product_id, ts, kind, source_id, balance,
       CASE WHEN low THEN 'turned_low' ELSE 'recovered' END AS transition
FROM x WHERE low <> COALESCE(prev_low, latch0)
"""

CURRENT_STOCK_SQL = f"""
WITH m AS (SELECT product_id, SUM(delta) AS d FROM ({STOCK_LEDGER_SQL}) GROUP BY 1)
SELECT p.id, CAST(p.quantity + COALESCE(m.d, 0) AS BIGINT) AS quantity
FROM products p LEFT JOIN m ON m.product_id = p.id
"""


def _ts(as_of) -> str:
    return (as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))) \
        .isoformat(sep=" ")


def expire_promos_sql(as_of=DEFAULT_AS_OF) -> str:
    return EXPIRE_PROMOS_SQL.format(as_of=_ts(as_of))


def purge_held_carts_sql(as_of=DEFAULT_AS_OF) -> str:
    return PURGE_HELD_CARTS_SQL.format(as_of=_ts(as_of))


def nightly_maintenance_sql(as_of=DEFAULT_AS_OF) -> str:
    return NIGHTLY_MAINTENANCE_SQL.format(as_of=_ts(as_of))


def purchase_expenses_sql(user_id: int = 1) -> str:
    return PURCHASE_EXPENSES_SQL.format(user_id=user_id)


def reverse_purchases_sql() -> str:
    from tillhouse.plans.catalog import body_sql
    return REVERSE_PURCHASES_SQL.format(pid=body_sql("purchase_id"), ct=body_sql("cartons"),
                                        upc=body_sql("units_per_carton"))


def stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return inventory.stock_ledger(t.products, t.purchases, t.checkouts, t.checkout_lines)


def stock_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Every low-stock threshold crossing along the stock ledger (batch twin of the stream)."""
    t = ShopTables(spark, folder)
    return inventory.stock_crossings(t.products, t.purchases, t.checkouts, t.checkout_lines)


def current_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of every product after all deliveries, reversals and sales."""
    t = ShopTables(spark, folder)
    return inventory.current_stock(t.products, t.purchases, t.checkouts, t.checkout_lines)


def deplete_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return inventory.deplete_stock(t.products, t.checkouts, t.checkout_lines)


def receive_purchases(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return inventory.receive_purchases(t.products, t.purchases)


def purchase_expenses(spark: SparkSession, folder: str, user_id: int = 1) -> DataFrame:
    t = ShopTables(spark, folder)
    return inventory.purchase_expenses(t.purchases, t.products, user_id)


def cost_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return inventory.cost_changes(t.purchases, t.products)


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.line_totals(ShopTables(spark, folder).checkout_lines)


def purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.purchase_totals(ShopTables(spark, folder).purchases)


def reverse_purchases(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Reversal requests judged; with ``out`` the reverse rows are appended to purchases and
    their units taken out of product stock there."""
    t = ShopTables(spark, folder)
    judged = inventory.reverse_purchases(t.form_posts, t.purchases)
    if out:
        staged = spark.read.parquet(write_table(judged, out, "reversal_requests"))
        rows = inventory.reversal_rows(staged, t.purchases)
        write_table(t.purchases.unionByName(rows), out, "purchases")
        taken = staged.filter("accepted").select("product_id", (-F.col("units")).alias("delta"))
        write_table(inventory.moved_stock(t.products, taken), out, "products")
        return staged
    return judged


def stock_transitions(spark: SparkSession, folder: str, out: str | None = None,
                      as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The low-stock sweep; with ``out`` the flipped products and one alert per row are written."""
    t = ShopTables(spark, folder)
    found = inventory.stock_transitions(t.products)
    if out:
        found = spark.read.parquet(write_table(found, out, "stock_transitions"))
        write_table(inventory.flip_latches(t.products, found), out, "products")
        write_batch(alerts.stock_transition_alerts(found, as_of), out, "notifications",
                    f"stock_sweep@{as_of}")
    return found


def expire_promos(spark: SparkSession, folder: str, as_of: datetime | str = DEFAULT_AS_OF,
                  out: str | None = None) -> DataFrame:
    t = ShopTables(spark, folder)
    expired = maintenance.expire_promos(t.product_promos, as_of)
    if out:
        expired = spark.read.parquet(write_table(expired, out, "expired_promos"))
        write_table(maintenance.disable_promos(t.product_promos, expired), out, "product_promos")
        write_batch(alerts.promo_expiry_alerts(expired, as_of), out, "notifications",
                    f"promo_expiry@{as_of}")
    return expired


def purge_held_carts(spark: SparkSession, folder: str, as_of: datetime | str = DEFAULT_AS_OF,
                     out: str | None = None) -> DataFrame:
    t = ShopTables(spark, folder)
    kept = maintenance.purge_held_carts(t.hold_carts, as_of)
    if out:
        kept = spark.read.parquet(write_table(kept, out, "hold_carts"))
    return kept


def nightly_maintenance(spark: SparkSession, folder: str, as_of: datetime | str = DEFAULT_AS_OF,
                        out: str | None = None) -> DataFrame:
    """Low-stock sweep, promotion expiry and held-cart purge at ``as_of``: three count rows.

    With ``out`` every new table state and the alerts are written there; a
    second run at the same moment over ``out`` finds nothing to do.
    """
    t = ShopTables(spark, folder)
    swept = inventory.stock_transitions(t.products)
    expired = maintenance.expire_promos(t.product_promos, as_of)
    kept = maintenance.purge_held_carts(t.hold_carts, as_of)
    dropped = t.hold_carts.join(kept.select("id"), "id", "left_anti")
    if out:
        swept = spark.read.parquet(write_table(swept, out, "stock_transitions"))
        expired = spark.read.parquet(write_table(expired, out, "expired_promos"))
        dropped = spark.read.parquet(write_table(dropped, out, "purged_hold_carts"))
        write_table(inventory.flip_latches(t.products, swept), out, "products")
        write_table(maintenance.disable_promos(t.product_promos, expired), out, "product_promos")
        write_table(t.hold_carts.join(dropped.select("id"), "id", "left_anti"), out, "hold_carts")
        write_batch(alerts.union_alerts([alerts.stock_transition_alerts(swept, as_of),
                                         alerts.promo_expiry_alerts(expired, as_of)]),
                    out, "notifications", f"nightly_maintenance@{as_of}")

    def counted(df, task):
        return df.agg(F.count(F.lit(1)).alias("affected_rows")).select(
            F.lit(task).alias("task"), "affected_rows")

    return (counted(swept, "stock_sweep").unionByName(counted(expired, "promo_expiry"))
            .unionByName(counted(dropped, "held_cart_purge")))
