"""Declared schemas of the shop tables.

Ids and id references are ``bigint``, money is ``decimal(10,2)``, times are
shop wall-clock ``timestamp_ntz``, flags are ``boolean``; counts typed by the
shop as ``int`` stay ``int``; everything else is ``string``.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()

# Money totals: sums of line amounts exceed decimal(10,2) quickly.
TOTAL = T.DecimalType(20, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("id", ID), ("name", STR), ("created_at", TS)),
    "admins": _schema(
        ("id", ID), ("fullname", STR), ("username", STR), ("email", STR), ("phone", STR),
        ("gender", STR), ("location", STR), ("role", STR), ("user_type", STR),
        ("company_id", ID), ("is_active", BOOL), ("last_login", TS), ("created_at", TS),
        ("updated_at", TS)),
    "products": _schema(
        ("id", ID), ("category_id", ID), ("name", STR), ("barcode", STR), ("image", STR),
        ("unit_per_carton", INT), ("carton_cost_price", MONEY), ("carton_selling_price", MONEY),
        ("unit_cost_price", MONEY), ("unit_selling_price", MONEY), ("quantity", INT),
        ("threshold", INT), ("low_stock", BOOL), ("status", STR), ("created_at", TS),
        ("updated_at", TS)),
    "suppliers": _schema(
        ("id", ID), ("product_id", ID), ("company", STR), ("name", STR), ("phone", STR),
        ("email", STR), ("location", STR), ("created_at", TS)),
    "product_promos": _schema(
        ("id", ID), ("product_id", ID), ("discount_type", STR), ("applies_to", STR),
        ("discount_value", MONEY), ("start_at", TS), ("end_at", TS), ("status", BOOL)),
    "purchases": _schema(
        ("id", ID), ("product_id", ID), ("supplier_id", ID), ("cartons", INT),
        ("units_per_carton", INT), ("unit_cost", MONEY), ("note", STR), ("status", STR),
        ("created_at", TS)),
    "expenses": _schema(
        ("id", ID), ("user_id", ID), ("reason", STR), ("amount", MONEY), ("status", STR),
        ("created_at", TS)),
    "checkouts": _schema(
        ("id", ID), ("user_id", ID), ("user_role", STR), ("total_amount", MONEY),
        ("payment_method", STR), ("paid_amount", MONEY), ("change_given", MONEY),
        ("customer_type", STR), ("customer_name", STR), ("note", STR), ("status", STR),
        ("created_at", TS)),
    "checkout_lines": _schema(
        ("id", ID), ("sale_id", ID), ("product_id", ID), ("quantity", INT),
        ("cost_price", MONEY), ("apply_to", STR), ("selling_price", MONEY)),
    "hold_carts": _schema(
        ("id", ID), ("user_id", ID), ("user_role", STR), ("cart_products", STR),
        ("status", STR), ("created_at", TS)),
    "cart_events": _schema(
        ("cart_id", ID), ("seq", ID), ("ts", TS), ("user_id", ID), ("op", STR),
        ("target_seq", ID), ("product_id", ID), ("quantity", INT), ("apply_to", STR),
        ("payment_method", STR), ("amount_received", MONEY)),
    "form_posts": _schema(
        ("post_id", ID), ("form", STR), ("user_id", ID), ("posted_at", TS), ("body", STR)),
}

SHOP_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables the shop writes but does not ship as inputs.
NOTIFICATIONS = _schema(
    ("id", ID), ("row_id", ID), ("table_name", STR), ("type", STR), ("title", STR),
    ("message", STR), ("is_read", BOOL), ("created_at", TS))
ACTIVITY_LOGS = _schema(
    ("id", ID), ("user_id", ID), ("user_role", STR), ("action", STR), ("is_read", BOOL),
    ("created_at", TS))
COMPANY = _schema(
    ("id", ID), ("admin_id", ID), ("name", STR), ("email", STR), ("location", STR),
    ("website", STR), ("image", STR), ("created_at", TS))
PROMO_SAVES = _schema(
    ("id", ID), ("promo_id", ID), ("saved_at", TS), ("user_id", ID), ("product_id", ID),
    ("start_at", TS), ("end_at", TS))
