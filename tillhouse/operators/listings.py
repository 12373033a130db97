"""Listings: registers, lookups, joined detail views, paging and contact exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, line_amount
from tillhouse.functions.rules import integer_of
from tillhouse.functions.text import field, mask_email

FULL_VIEW_ROLES = ("admin", "manager")


def visible_products(products: DataFrame, role: str | None) -> DataFrame:
    """Every product for admins and managers; active products for everyone else."""
    if role in FULL_VIEW_ROLES:
        return products
    return products.filter(F.col("status") == "active")


def completed_checkouts(checkouts: DataFrame) -> DataFrame:
    """The sales register: checkouts with status exactly 'completed'."""
    return checkouts.filter(F.col("status") == "completed")


def active_expenses(expenses: DataFrame) -> DataFrame:
    """The expense register without soft-deleted rows."""
    return expenses.filter(F.col("status") == "active")


def lookup_by_keys(df: DataFrame, requests: DataFrame, key: str, alt_key: str | None = None) -> DataFrame:
    """Rows of ``df`` named by ``requests`` on ``key`` or on ``alt_key``, each row once.

    Two semi-joins, the second excluding rows the first already found, so no
    de-duplicating shuffle is needed.
    """
    by_key = requests.select(key).filter(F.col(key).isNotNull())
    found = df.join(by_key, key, "left_semi")
    if alt_key is None:
        return found
    by_alt = requests.select(alt_key).filter(F.col(alt_key).isNotNull())
    extra = df.join(by_alt, alt_key, "left_semi").join(by_key, key, "left_anti")
    return found.unionByName(extra)


def product_edit_requests(form_posts: DataFrame) -> DataFrame:
    """post_id, id, barcode named by product edit posts."""
    return (form_posts.filter(F.col("form") == "product_edit")
            .select("post_id", integer_of(field("body", "id")).alias("id"),
                    field("body", "barcode").alias("barcode")))


def lookup_products(form_posts: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue rows named by product edit posts, by id or exact barcode."""
    return lookup_by_keys(products, product_edit_requests(form_posts), "id", "barcode")


def alert_recipients(admins: DataFrame, strict: bool = False) -> DataFrame:
    """recipients (distinct emails sorted and joined by ', ') and recipient_count.

    Active admins and all managers receive alerts; with ``strict`` managers
    must be active too.  The list is one row by nature and is bounded by the
    number of staff.
    """
    active = F.coalesce(F.col("is_active"), F.lit(False))
    manager = F.col("role") == "manager"
    if strict:
        manager = manager & active
    chosen = admins.filter(((F.col("role") == "admin") & active) | manager)
    emails = chosen.agg(F.array_sort(F.collect_set("email")).alias("e"))
    return emails.select(F.array_join("e", ", ").alias("recipients"),
                         F.size("e").cast("bigint").alias("recipient_count"))


def search_words(text: str | None) -> list[str]:
    """The words of a search, in lower case."""
    return [w.lower() for w in (text or "").split()]


def table_search(df: DataFrame, text: str | None, columns: list[str]) -> DataFrame:
    """Rows where every white-space separated word of ``text`` occurs, ignoring case,
    in at least one of ``columns``.  Blank text matches every row."""
    cond = F.lit(True)
    for w in search_words(text):
        needle = F.lit(w)
        hit = F.lit(False)
        for c in columns:
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        cond = cond & hit
    return df.filter(cond)


def _product_names(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), "name", "image")


def line_details(checkout_lines: DataFrame, products: DataFrame,
                 sale_id: int | None = None) -> DataFrame:
    """Lines of known products with name, image and line_total; newest first."""
    lines = checkout_lines if sale_id is None else checkout_lines.filter(
        F.col("sale_id") == F.lit(sale_id))
    return (lines.join(_product_names(products), "product_id")
            .select("id", "sale_id", "product_id", "name", "image", "quantity", "apply_to",
                    "selling_price",
                    line_amount("quantity", "selling_price").cast(TOTAL_TYPE).alias("line_total"))
            .orderBy(F.desc("id")))


def purchase_history(purchases: DataFrame, products: DataFrame,
                     product_id: int | None = None) -> DataFrame:
    """Deliveries and reversals of known products with name and image; newest first."""
    rows = purchases if product_id is None else purchases.filter(
        F.col("product_id") == F.lit(product_id))
    return (rows.join(_product_names(products), "product_id")
            .select(*purchases.columns, "name", "image").orderBy(F.desc("id")))


def promo_catalog(product_promos: DataFrame, products: DataFrame,
                  product_id: int | None = None) -> DataFrame:
    """All promotions of known products, expired and disabled too; newest first."""
    rows = product_promos if product_id is None else product_promos.filter(
        F.col("product_id") == F.lit(product_id))
    return (rows.join(_product_names(products), "product_id")
            .select(*product_promos.columns, "name", "image").orderBy(F.desc("id")))


def sorted_page(df: DataFrame, page: int = 1, size: int = 10, order_by: str = "id") -> DataFrame:
    """Rows (page − 1) × size + 1 to page × size in descending ``order_by`` order, with row_no.

    A top-(page × size) selection, so deep pages cost more; the row numbers
    are computed over the at most ``size`` rows of the page.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    skip = (page - 1) * size
    chosen = df.orderBy(F.desc(order_by)).offset(skip).limit(size)
    w = Window.orderBy(F.desc(order_by))
    return chosen.withColumn("row_no", (F.row_number().over(w) + F.lit(skip)).cast("bigint"))


def masked_contacts(people: DataFrame) -> DataFrame:
    """id, fullname, phone and the partly masked email of every person."""
    return people.select("id", "fullname", "phone", mask_email("email").alias("masked_email"))


def last_login(admins: DataFrame, logins: DataFrame | None = None) -> DataFrame:
    """id, username, last_login: the stored time, or a later one from a login log."""
    out = admins.select("id", "username", F.col("last_login"))
    if logins is not None:
        latest = logins.groupBy(F.col("user_id").alias("id")).agg(F.max("ts").alias("seen"))
        out = out.join(latest, "id", "left").select(
            "id", "username", F.greatest("last_login", "seen").alias("last_login"))
    return out.withColumn("last_login_label", F.date_format("last_login", "yyyy-MMM-dd HH:mm:ss"))


PLACEHOLDER_COMPANY_NAME = "company"


def staff_company(admins: DataFrame, company: DataFrame) -> DataFrame:
    """Each staff member with their company profile, or placeholder company 0 named 'company'."""
    comp = company.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"),
                          F.col("email").alias("company_email"),
                          F.col("location").alias("company_location"),
                          F.lit(True).alias("_found"))
    joined = admins.select("id", "fullname", "role", "company_id").join(comp, "company_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(
        "id", "fullname", "role",
        F.when(found, F.col("company_id")).otherwise(F.lit(0).cast("bigint")).alias("company_id"),
        F.when(found, F.col("company_name")).otherwise(F.lit(PLACEHOLDER_COMPANY_NAME))
        .alias("company_name"),
        F.when(found, F.col("company_email")).alias("company_email"),
        F.when(found, F.col("company_location")).alias("company_location"))


def receipts(checkouts: DataFrame, checkout_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One printable receipt per checkout with lines of known products, lines by id.

    The lines are gathered per sale (a sale's own lines, so the array is
    bounded by the size of one checkout), then joined to the header once.
    """
    lines = checkout_lines.join(_product_names(products), "product_id").select(
        "sale_id", F.struct(
            F.col("id").alias("_order"), "name", "quantity", "selling_price",
            line_amount("quantity", "selling_price").cast(TOTAL_TYPE).alias("line_total"))
        .alias("line"))
    grouped = lines.groupBy("sale_id").agg(F.array_sort(F.collect_list("line")).alias("_lines"))
    heads = checkouts.select(F.col("id").alias("sale_id"), "total_amount", "payment_method",
                             "created_at")
    return heads.join(grouped, "sale_id").select(
        "sale_id", "total_amount", "payment_method", "created_at",
        F.transform("_lines", lambda e: e.dropFields("_order")).alias("lines"))


def supplier_listing(suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Every supplier with the name of the product it supplies (NULL when none or
    unknown), newest first."""
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (suppliers.join(names, "product_id", "left")
            .select(*suppliers.columns, "product_name").orderBy(F.desc("id")))
