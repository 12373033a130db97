"""Alert, activity-log, feed and dashboard jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import next_ids
from tillhouse.functions.lineage import materialize
from tillhouse.operators import alerts, backlog, carts, forms, inventory, maintenance, profit, rankings
from tillhouse.plans import DEFAULT_AS_OF
from tillhouse.sources import ShopTables, read_if_written

ALERT_KEY = ("table_name", "type", "row_id")
ACTION_KEY = ("user_id", "action")


def _alert_rows(spark: SparkSession, folder: str, as_of: datetime | str) -> DataFrame:
    t = ShopTables(spark, folder)
    parts = [
        alerts.new_product_alerts(forms.admit_new_products(t.form_posts, t.products)),
        alerts.cost_rise_alerts(inventory.cost_changes(t.purchases, t.products), t.purchases),
        alerts.delivery_alerts(t.purchases),
        alerts.expense_alerts(t.expenses),
        alerts.promotion_alerts(t.product_promos),
        alerts.staff_update_alerts(forms.apply_staff_updates(t.form_posts, t.admins)),
        alerts.stock_transition_alerts(inventory.stock_transitions(t.products), as_of),
        alerts.promo_expiry_alerts(maintenance.expire_promos(t.product_promos, as_of), as_of),
    ]
    return alerts.union_alerts(parts)


def notification_events(spark: SparkSession, folder: str,
                        as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Alert rows for new products, cost rises, deliveries and reversals, expenses,
    promotions, account changes, stock transitions and promotion expiries.

    Each gets an id in (created_at, table_name, type, row_id) order and starts unread.
    """
    rows = _alert_rows(spark, folder, as_of)
    empty = spark.range(0).select(F.lit(0).cast("bigint").alias("id"))
    numbered = next_ids(rows, empty, ["created_at", "table_name", "type", "row_id"], out="id")
    return numbered.select("id", *alerts.ALERT_COLUMNS, "is_read")


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """One activity-log row per form post that its job applies and completed sale, with the actor's role."""
    t = ShopTables(spark, folder)
    posts = materialize(t.form_posts)
    decided = backlog.decisions(posts, backlog.judge(posts, t), t)
    return alerts.audit_trail(decided.filter("applied"), t.checkouts, t.admins)


def notification_feed(spark: SparkSession, folder: str, role: str | None = "cashier",
                      k: int = 20, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The newest unread alerts the role sees, at most ``k``.

    They come from the folder's notifications table, or without one from the alerts that the other
    tables give rise to.  Alerts of one moment are ordered by their natural key.
    """
    stored = read_if_written(spark, folder, "notifications")
    rows = _alert_rows(spark, folder, as_of) if stored is None else stored
    return alerts.notification_feed(rows, role, k, tie_break=ALERT_KEY)


def activity_feed(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` newest unread staff actions of the folder's activity log, or without one of the
    actions that form posts and sales record."""
    stored = read_if_written(spark, folder, "activity_logs")
    rows = audit_trail(spark, folder).withColumn("is_read", F.lit(False)) if stored is None else stored
    return alerts.activity_feed(rows, k, tie_break=ACTION_KEY)


def dashboard_page(spark: SparkSession, folder: str, user_id: int = 1, role: str = "admin",
                   as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Everything one dashboard load shows, as (section, item_no, value) rows.

    Sections: daily_series, period_kpis, entity_counts, stock_alert_counts,
    top_products, notifications, activity, cart_badge.  ``value`` is the row
    as JSON.  Each section is its own lazy plan; the union runs them as one job.
    """
    t = ShopTables(spark, folder)
    gross = profit.daily_gross_profit(t.checkouts, t.checkout_lines, t.products)
    series = profit.cumulative_net_profit(profit.daily_net_profit(gross, t.expenses))
    open_lines = carts.replay_carts(t.cart_events).filter(F.col("user_id") == F.lit(user_id))
    badge = carts.cart_totals(open_lines, t.products).agg(
        F.count(F.lit(1)).alias("open_carts"),
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("open_lines"),
        F.coalesce(F.sum("subtotal"), F.lit(0)).cast("decimal(20,2)").alias("open_subtotal"))
    newest = F.desc_nulls_last("created_at")
    sections = [
        ("daily_series", series, ["day"]),
        ("period_kpis", profit.period_kpis(t.checkouts, t.checkout_lines, t.products, t.expenses, as_of),
         None),
        ("entity_counts", rankings.entity_counts(t.products, t.product_promos, t.admins, t.hold_carts,
                                                 t.suppliers, t.categories), None),
        ("stock_alert_counts", rankings.stock_alert_counts(t.products), None),
        ("top_products", rankings.top_products(t.checkout_lines, t.products, 5),
         [F.desc("quantity_sold"), "id"]),
        ("notifications", notification_feed(spark, folder, role, 20, as_of),
         [newest, *map(F.desc, ALERT_KEY)]),
        ("activity", activity_feed(spark, folder, 50), [newest, *map(F.desc, ACTION_KEY)]),
        ("cart_badge", badge, None),
    ]
    out = None
    for name, df, order in sections:
        # every section is small (a calendar of days or a capped list), so one
        # ordered window per section is cheap
        place = F.row_number().over(Window.orderBy(*(order or df.columns[:1]))).cast("bigint")
        part = df.select(F.lit(name).alias("section"), place.alias("item_no"),
                         F.to_json(F.struct(*df.columns)).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out
