"""Data-quality jobs over raw form posts and over the stored tables.

Validation returns one row per post with the ordered list of failed rules
(``errors``), its first element and ``is_valid``, so callers can split clean
posts from a quarantine without losing any row.  The rules mirror the shop's
form checks; gaps in them (a pack size of 0, a percent above 100) are kept as
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_object
from tillhouse.functions.rules import ISO_DATE, Rule, iso_moment, spark_errors

PRODUCT_RULES = [
    Rule("pName", "max_len", (70,)),
    Rule("cartonCostPrice", "number_positive"),
    Rule("cartonSellingPrice", "number_positive"),
    Rule("unitPerCarton", "int_min", (0,)),
    Rule("unitCostPrice", "number_positive"),
    Rule("unitSellingPrice", "number_positive"),
    Rule("treshold", "int_min", (0,)),
]
PURCHASE_RULES = [
    Rule("product_id", "int_min", (1,)),
    Rule("supplyer_id", "int_min", (1,)),
    Rule("carton", "int_min", (1,)),
    Rule("unit_cost_price", "number_above", (1,)),
]
PROMO_RULES = [
    Rule("product_id", "int_min", (0,)),
    Rule("discount_type", "enum", ("percent", "fiat")),
    Rule("applied_to", "enum", ("carton", "unit", "both")),
    Rule("discount", "number_positive"),
    Rule("start_at", "iso_date"),
    Rule("end_at", "iso_date"),
]
EXPENSE_RULES = [
    Rule("amount", "number_positive"),
    Rule("reason", "present"),
    Rule("spent_at", "iso_date"),
]
SUPPLIER_RULES = [
    Rule("product", "present"),
    Rule("sName", "len_between", (2, 255)),
    # supplier phones: the digits rule and at most 15 characters in all
    Rule("sPhone", "short_phone"),
    Rule("sAddress", "len_between", (5, 255)),
    Rule("sCompany", "len_between", (2, 255)),
]
CATEGORY_RULES = [Rule("category", "max_len", (100,))]
ID_RULES = {
    "reversal": [Rule("purchase_id", "int_min", (1,))],
    "expense_delete": [Rule("id", "int_min", (1,))],
    "category_delete": [Rule("id", "int_min", (1,))],
}


def staff_rules(mode: str = "signup") -> list[Rule]:
    """Staff rules; update mode skips role, first_run also skips address and gender."""
    rules = [Rule("fname", "min_len", (3,)), Rule("username", "min_len", (3,)),
             Rule("email", "email"), Rule("mobile", "phone")]
    if mode != "first_run":
        rules.append(Rule("address", "min_len", (5,)))
    if mode == "signup":
        rules.append(Rule("role", "enum", ("admin", "manager", "cashier", "staff")))
    if mode != "first_run":
        rules.append(Rule("gender", "enum", ("male", "female")))
    return rules


def promo_order_code(body: Column | str = "body") -> Column:
    """end_at_not_after_start when both dates are valid and end_at ≤ start_at."""
    b = F.col(body) if isinstance(body, str) else body
    start = iso_moment(F.get_json_object(b, "$.start_at"))
    end = iso_moment(F.get_json_object(b, "$.end_at"))
    ok_start = F.get_json_object(b, "$.start_at").rlike(f"^(?:{ISO_DATE})\\z")
    ok_end = F.get_json_object(b, "$.end_at").rlike(f"^(?:{ISO_DATE})\\z")
    return F.when(ok_start & ok_end & (end <= start), F.lit("end_at_not_after_start"))


FORM_RULES: dict[str, tuple[list[Rule], list]] = {
    "product": (PRODUCT_RULES, []),
    "product_edit": (PRODUCT_RULES, []),
    "purchase": (PURCHASE_RULES, []),
    "promo": (PROMO_RULES, ["promo_order"]),
    "promo_edit": (PROMO_RULES, ["promo_order"]),
    "expense": (EXPENSE_RULES, []),
    "supplier": (SUPPLIER_RULES, []),
    "staff": (staff_rules("signup"), []),
    "staff_update": (staff_rules("update"), []),
    "category": (CATEGORY_RULES, []),
    **{form: (rules, []) for form, rules in ID_RULES.items()},
}


def _extras(names: list[str]) -> list[Column]:
    return [promo_order_code() for n in names if n == "promo_order"]


def _result(posts: DataFrame, errors: Column, keep: list[str]) -> DataFrame:
    return (posts.select(*keep, errors.alias("errors"))
            .select(*keep, (F.size("errors") == 0).alias("is_valid"), "errors",
                    F.get(F.col("errors"), 0).alias("first_error")))


def validate(form_posts: DataFrame, forms: tuple[str, ...], rules: list[Rule],
             extra: list[Column] | None = None) -> DataFrame:
    """post_id, is_valid, errors, first_error for posts of the given forms."""
    posts = form_posts.filter(F.col("form").isin(*forms))
    return _result(posts, spark_errors(F.col("body"), rules, extra), ["post_id"])


def validate_products(form_posts: DataFrame) -> DataFrame:
    return validate(form_posts, ("product", "product_edit"), PRODUCT_RULES)


def validate_purchases(form_posts: DataFrame) -> DataFrame:
    return validate(form_posts, ("purchase",), PURCHASE_RULES)


def validate_promos(form_posts: DataFrame) -> DataFrame:
    return validate(form_posts, ("promo", "promo_edit"), PROMO_RULES, [promo_order_code()])


def validate_expenses(form_posts: DataFrame) -> DataFrame:
    return validate(form_posts, ("expense",), EXPENSE_RULES)


def validate_suppliers(form_posts: DataFrame) -> DataFrame:
    return validate(form_posts, ("supplier",), SUPPLIER_RULES)


def validate_staff(form_posts: DataFrame, mode: str | None = None) -> DataFrame:
    """Staff posts: 'staff' in signup mode and 'staff_update' in update mode, unless
    ``mode`` forces one mode (such as first_run) for both."""
    posts = form_posts.filter(F.col("form").isin("staff", "staff_update"))
    if mode is not None:
        errors = spark_errors(F.col("body"), staff_rules(mode))
    else:
        errors = F.when(F.col("form") == "staff", spark_errors(F.col("body"), staff_rules("signup"))) \
            .otherwise(spark_errors(F.col("body"), staff_rules("update")))
    return _result(posts, errors, ["post_id"])


def validate_categories(form_posts: DataFrame) -> DataFrame:
    return validate(form_posts, ("category",), CATEGORY_RULES)


def quarantine_form_posts(form_posts: DataFrame) -> DataFrame:
    """Every post with its form's rules applied; unknown forms get ['unknown_form']."""
    errors = F.lit(None).cast("array<string>")
    chain = None
    for form, (rules, extra) in FORM_RULES.items():
        e = spark_errors(F.col("body"), rules, _extras(extra))
        chain = F.when(F.col("form") == form, e) if chain is None else chain.when(F.col("form") == form, e)
    is_obj = is_object("body")
    errors = (F.when(~is_obj, F.array(F.lit("malformed_body")))
              .otherwise(chain.otherwise(F.array(F.lit("unknown_form")))))
    return _result(form_posts, errors, ["post_id", "form"])


# Constraint audit: the declared unique, check, length and foreign-key rules.
UNIQUE = [("products", "barcode"), ("admins", "email"), ("admins", "phone")]
CHECKS = [("admins", "gender", ("male", "female")),
          ("product_promos", "discount_type", ("fiat", "percent")),
          ("product_promos", "applies_to", ("unit", "carton", "both"))]
LENGTHS = [("categories", "name", 100), ("products", "name", 255), ("products", "barcode", 100),
           ("admins", "fullname", 200), ("admins", "username", 100), ("admins", "email", 100),
           ("admins", "phone", 100), ("suppliers", "company", 200), ("suppliers", "name", 200),
           ("suppliers", "phone", 200), ("suppliers", "email", 200), ("suppliers", "location", 200),
           ("checkouts", "customer_name", 50)]
FOREIGN_KEYS = [("products", "category_id", "categories"),
                ("checkout_lines", "sale_id", "checkouts"),
                ("checkout_lines", "product_id", "products"),
                ("purchases", "product_id", "products"),
                ("purchases", "supplier_id", "suppliers"),
                ("product_promos", "product_id", "products"),
                ("suppliers", "product_id", "products"),
                ("checkouts", "user_id", "admins"),
                ("expenses", "user_id", "admins"),
                ("hold_carts", "user_id", "admins")]


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, constraint_name, row_id: one row per violating row and constraint.

    Unique values are found with a per-value count (an aggregate, then a join
    back on the repeated values only); foreign keys with an anti-join against
    the target ids.
    """
    def tag(df, table, constraint):
        return df.select(F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"),
                         F.col("id").alias("row_id"))

    parts = []
    for table, col in UNIQUE:
        t = tables[table]
        repeated = t.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")) \
            .filter("n > 1").select(col)
        parts.append(tag(t.join(repeated, col, "left_semi"), table, f"{col}_unique"))
    for table, col, allowed in CHECKS:
        t = tables[table]
        parts.append(tag(t.filter(F.col(col).isNotNull() & ~F.col(col).isin(*allowed)), table,
                         f"{col}_check"))
    for table, col, limit in LENGTHS:
        t = tables[table]
        parts.append(tag(t.filter(F.length(col) > limit), table, f"{col}_length"))
    for table, col, target in FOREIGN_KEYS:
        t = tables[table]
        ids = tables[target].select(F.col("id").alias(col))
        parts.append(tag(t.filter(F.col(col).isNotNull()).join(ids, col, "left_anti"), table,
                         f"{col}_fk"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
