"""Alert and activity-log rows raised by the shop's writes and timed jobs.

Each source change becomes one row through a ``select``; the sources are
combined with ``unionByName`` (no joins between them).  Type codes are the
shop's stored values, including the historical spelling ``stuck_increase``
for stock that recovered above its threshold.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import ntz
from tillhouse.operators.listings import completed_checkouts


ALERT_COLUMNS = ["row_id", "table_name", "type", "title", "message", "created_at"]
FULL_FEED_ROLES = ("admin", "manager")


def _lit(v: str | Column) -> Column:
    return F.lit(v) if isinstance(v, str) else v


def _alert(df: DataFrame, row_id: Column, table: str, kind: str | Column, title: str | Column,
           message: Column, created_at: Column) -> DataFrame:
    return df.select(row_id.cast("bigint").alias("row_id"), F.lit(table).alias("table_name"),
                     _lit(kind).alias("type"), _lit(title).alias("title"), message.alias("message"),
                     created_at.alias("created_at"), F.lit(False).alias("is_read"))


def stock_transition_alerts(transitions: DataFrame, as_of: datetime | str) -> DataFrame:
    """One low_stock (turned low) or stuck_increase (recovered) alert per transition."""
    low = F.col("transition") == "turned_low"
    return _alert(
        transitions, F.col("id"), "products",
        F.when(low, "low_stock").otherwise("stuck_increase"),
        F.when(low, "Low stock").otherwise("Stock restored"),
        F.format_string("%s has %d units left (threshold %d)", F.col("name"), F.col("quantity"),
                        F.col("threshold")),
        ntz(as_of))


def promo_expiry_alerts(expired: DataFrame, as_of: datetime | str) -> DataFrame:
    """One promo_due alert per expired promotion."""
    return due_promotion_alerts(expired.withColumnRenamed("id", "promo_id").withColumn("expired_at", ntz(as_of)))


def due_promotion_alerts(expired: DataFrame) -> DataFrame:
    """One promo_due alert per expired promotion, at the moment it expired."""
    return _alert(expired, F.col("promo_id"), "product_promos", "promo_due", "Promotion ended",
                  F.format_string("promotion %d of product %d ended at %s", F.col("promo_id"),
                                  F.col("product_id"), F.col("end_at").cast("string")),
                  F.col("expired_at"))


def crossing_alerts(crossings: DataFrame) -> DataFrame:
    """One low_stock or stuck_increase alert per threshold crossing, at its moment."""
    low = F.col("transition") == "turned_low"
    return _alert(crossings, F.col("product_id"), "products", F.when(low, "low_stock").otherwise("stuck_increase"),
                  F.when(low, "Low stock").otherwise("Stock restored"),
                  F.format_string("product %d has %d units left", F.col("product_id"), F.col("balance")), F.col("ts"))


def cost_rise_alerts(changes: DataFrame, purchases: DataFrame) -> DataFrame:
    """One price change alert per delivery costed above the catalogue."""
    rises = changes.filter(F.col("direction") == "increase").join(
        purchases.select(F.col("id").alias("purchase_id"), "created_at"), "purchase_id")
    return _alert(rises, F.col("purchase_id"), "purchases", "price change", "Cost increase",
                  F.format_string("unit cost of product %d rose from %s to %s", F.col("product_id"),
                                  F.col("old_cost").cast("string"), F.col("new_cost").cast("string")),
                  F.col("created_at"))


def delivery_alerts(purchases: DataFrame) -> DataFrame:
    """One purchase or reversal alert per purchases row."""
    rows = purchases.filter(F.col("status").isin("purchase", "reverse"))
    rev = F.col("status") == "reverse"
    return _alert(rows, F.col("id"), "purchases", F.when(rev, "reversal").otherwise("purchase"),
                  F.when(rev, "Delivery reversed").otherwise("Delivery received"),
                  F.format_string("%d cartons of product %d", F.col("cartons"), F.col("product_id")),
                  F.col("created_at"))


def expense_alerts(expenses: DataFrame) -> DataFrame:
    return _alert(expenses, F.col("id"), "expenses", "expenses", "Expense recorded",
                  F.format_string("%s: %s", F.col("reason"), F.col("amount").cast("string")),
                  F.col("created_at"))


def promotion_alerts(product_promos: DataFrame) -> DataFrame:
    return _alert(product_promos, F.col("id"), "product_promos", "promo", "Promotion created",
                  F.format_string("%s %s off product %d (%s)", F.col("discount_value").cast("string"),
                                  F.col("discount_type"), F.col("product_id"), F.col("applies_to")),
                  F.col("start_at"))


def new_product_alerts(admitted: DataFrame) -> DataFrame:
    """One product alert per added product (admit_new_products output with posted_at)."""
    added = admitted.filter(F.col("verdict") == "added")
    return _alert(added, F.col("product_id"), "products", "product alert", "New product",
                  F.format_string("%s was added", F.col("name")), F.col("posted_at"))


def staff_update_alerts(judged: DataFrame) -> DataFrame:
    """One account_update alert per updated post of the staff update job."""
    return _alert(judged.filter("verdict = 'updated'"), F.col("staff_id"), "admins", "account_update",
                  "Account updated", F.format_string("account %d was updated", F.col("staff_id")), F.col("posted_at"))


def union_alerts(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def notification_feed(notifications: DataFrame, role: str | None, k: int = 20,
                      strict: bool = False, tie_break: tuple[str, ...] = ("id",)) -> DataFrame:
    """The k newest unread alerts a role sees in the header bell.

    Admins and managers see every unread alert.  Other roles see unread
    promotions and every low_stock alert, read or not, unless ``strict``.
    Alerts of the same moment are ordered by ``tie_break``, newest first.
    """
    unread = ~F.coalesce(F.col("is_read"), F.lit(False))
    if role in FULL_FEED_ROLES:
        cond = unread
    elif strict:
        cond = unread & F.col("type").isin("promo", "low_stock")
    else:
        cond = (unread & (F.col("type") == "promo")) | (F.col("type") == "low_stock")
    order = [F.desc_nulls_last("created_at")] + [F.desc(c) for c in tie_break]
    return notifications.filter(cond).orderBy(*order).limit(k)


def activity_feed(activity_logs: DataFrame, k: int = 50,
                  tie_break: tuple[str, ...] = ("id",)) -> DataFrame:
    """The k newest unread staff actions; same-moment actions ordered by ``tie_break``."""
    unread = ~F.coalesce(F.col("is_read"), F.lit(False))
    order = [F.desc_nulls_last("created_at")] + [F.desc(c) for c in tie_break]
    return activity_logs.filter(unread).orderBy(*order).limit(k)


FORM_ACTIONS = {
    "product": "added a product",
    "product_edit": "edited a product",
    "purchase": "recorded a delivery",
    "reversal": "reversed a delivery",
    "promo": "created a promotion",
    "promo_edit": "edited a promotion",
    "expense": "recorded an expense",
    "expense_delete": "deleted an expense",
    "supplier": "added a supplier",
    "staff": "registered a staff member",
    "staff_update": "updated a staff account",
    "category": "added a category",
    "category_delete": "deleted a category",
}


def logged_actions(posts: DataFrame, admins: DataFrame) -> DataFrame:
    """One activity row per form post, stamped with the poster's current role."""
    names = F.create_map(*[F.lit(x) for pair in FORM_ACTIONS.items() for x in pair])
    action = F.coalesce(F.element_at(names, F.col("form")), F.concat(F.lit("submitted "), F.col("form")))
    return _with_role(posts.select(
        "user_id", action.alias("action"), F.col("posted_at").alias("created_at"),
        F.lit("form_posts").alias("source"), F.col("post_id").alias("source_id")), admins)


def _with_role(actions: DataFrame, admins: DataFrame) -> DataFrame:
    roles = admins.select(F.col("id").alias("user_id"), F.col("role").alias("user_role"))
    return actions.join(roles, "user_id", "left").select(
        "user_id", "user_role", "action", "created_at", "source", "source_id")


def audit_trail(applied_posts: DataFrame, checkouts: DataFrame, admins: DataFrame) -> DataFrame:
    """user_id, user_role, action, created_at: one row per applied staff form post and completed sale.

    The role is the actor's current role, attached by a join to the staff table.
    """
    sales = completed_checkouts(checkouts).select(
        "user_id", F.format_string("completed sale %d", F.col("id")).alias("action"), "created_at",
        F.lit("checkouts").alias("source"), F.col("id").alias("source_id"))
    return logged_actions(applied_posts, admins).unionByName(_with_role(sales, admins))
