"""Jobs for registers, listings, rankings, counters and per-cashier figures."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cashier, forms, listings, rankings
from tillhouse.operators.blocks import BlockTable
from tillhouse.plans import DEFAULT_AS_OF
from tillhouse.session import shared_work_dir
from tillhouse.sources import ShopTables


def body_sql(field: str, body: str = "body") -> str:
    """DuckDB text of a top-level field of a JSON-object form body (NULL otherwise)."""
    return (f"(CASE WHEN json_valid({body}) AND json_type({body}::JSON) = 'OBJECT' "
            f"THEN json_extract_string({body}, '$.{field}') END)")


CASHIER_DAILY_SALES_SQL = """
SELECT user_id, CAST(created_at AS DATE) AS day, COUNT(*) AS sale_count,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_amount
FROM checkouts WHERE status = 'completed' AND created_at IS NOT NULL GROUP BY 1, 2
"""

CASHIER_PAYMENT_MIX_SQL = """
SELECT user_id, CAST(created_at AS DATE) AS day, payment_method, COUNT(*) AS sale_count
FROM checkouts WHERE status = 'completed' AND created_at IS NOT NULL GROUP BY 1, 2, 3
"""

CASHIER_HELD_CARTS_SQL = """
SELECT user_id, CAST(created_at AS DATE) AS day, COUNT(*) AS held_count
FROM hold_carts WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_PROFIT_SQL = """
SELECT c.id, c.name, COUNT(*) AS line_count,
       CAST(SUM(l.quantity * l.cost_price) AS DECIMAL(20,2)) AS cost,
       CAST(SUM(l.quantity * (l.selling_price - l.cost_price)) AS DECIMAL(20,2)) AS profit,
       SUM(l.quantity * (l.selling_price - l.cost_price)) < 0 AS is_loss
FROM checkout_lines l JOIN products p ON l.product_id = p.id JOIN categories c ON p.category_id = c.id
GROUP BY c.id, c.name ORDER BY profit DESC, id
"""

PRODUCT_PROFIT_SQL = """
SELECT p.id, p.name, c.name AS category, CAST(SUM(l.quantity) AS BIGINT) AS quantity,
       CAST(SUM(l.quantity * l.cost_price) AS DECIMAL(20,2)) AS cost,
       CAST(SUM(l.quantity * (l.selling_price - l.cost_price)) AS DECIMAL(20,2)) AS profit,
       SUM(l.quantity * (l.selling_price - l.cost_price)) < 0 AS is_loss
FROM checkout_lines l JOIN products p ON l.product_id = p.id JOIN categories c ON p.category_id = c.id
GROUP BY p.id, p.name, c.name ORDER BY profit DESC, id
"""

CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT c.id, c.name, COUNT(p.id) AS product_count
FROM categories c LEFT JOIN products p ON p.category_id = c.id
GROUP BY c.id, c.name ORDER BY product_count DESC, id
"""

STAFF_BY_ROLE_SQL = "SELECT role, COUNT(*) AS staff_count FROM admins GROUP BY role"

ENTITY_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM products) AS product_count,
       (SELECT COUNT(*) FROM product_promos WHERE status) AS enabled_promo_count,
       (SELECT COUNT(*) FROM admins) AS staff_count,
       (SELECT COUNT(*) FROM hold_carts) AS hold_count,
       (SELECT COUNT(DISTINCT username) FROM admins) AS username_count,
       (SELECT CAST(COALESCE(COUNT(DISTINCT company) + MAX(CASE WHEN company IS NULL THEN 1 ELSE 0 END), 0)
               AS BIGINT) FROM suppliers) AS supplier_company_count,
       (SELECT COUNT(DISTINCT name) FROM categories) AS category_name_count
"""

STOCK_ALERT_COUNTS_SQL = """
SELECT COUNT(DISTINCT CASE WHEN quantity < threshold THEN name END) AS below_threshold,
       COUNT(DISTINCT CASE WHEN quantity = 0 THEN name END) AS out_of_stock
FROM products
"""

TOP_PRODUCTS_SQL = """
SELECT p.id, p.name, p.image, CAST(SUM(l.quantity) AS BIGINT) AS quantity_sold
FROM checkout_lines l JOIN products p ON l.product_id = p.id
GROUP BY p.id, p.name, p.image ORDER BY quantity_sold DESC, id LIMIT 5
"""

TOP_STOCKED_SQL = "SELECT id, name, quantity FROM products ORDER BY quantity DESC, id LIMIT 10"

TOP_MARGIN_SQL = """
SELECT id, name,
       (CAST(unit_selling_price AS DOUBLE) - CAST(unit_cost_price AS DOUBLE))
         / CAST(unit_selling_price AS DOUBLE) AS margin
FROM products WHERE unit_selling_price <> 0 ORDER BY margin DESC, id LIMIT 10
"""

INVENTORY_SUMMARY_SQL = """
SELECT CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units_in_stock,
       CAST(COALESCE(SUM(quantity * unit_cost_price), 0) AS DECIMAL(20,2)) AS stock_value,
       COUNT(DISTINCT category_id) AS categories_in_use,
       (SELECT COUNT(DISTINCT product_id) FROM product_promos
         WHERE status AND start_at <= TIMESTAMP '{as_of}' AND end_at > TIMESTAMP '{as_of}')
         AS products_on_promo
FROM products
"""

STOCK_STATUS_MIX_SQL = """
WITH k AS (SELECT CASE WHEN quantity <= 0 THEN 'out_of_stock' WHEN quantity <= threshold THEN 'low'
                       ELSE 'in_stock' END AS s FROM products),
c(stock_status, o) AS (VALUES ('out_of_stock', 0), ('low', 1), ('in_stock', 2)),
n AS (SELECT COUNT(*) AS total FROM products)
SELECT c.stock_status, COUNT(k.s) AS product_count,
       CAST(CASE WHEN MAX(n.total) > 0 THEN COUNT(k.s) / MAX(n.total) ELSE 0 END AS DOUBLE) AS share
FROM c CROSS JOIN n LEFT JOIN k ON k.s = c.stock_status
GROUP BY c.stock_status, c.o ORDER BY c.o
"""

VISIBLE_PRODUCTS_SQL = "SELECT * FROM products WHERE status = 'active'"
COMPLETED_CHECKOUTS_SQL = "SELECT * FROM checkouts WHERE status = 'completed'"
ACTIVE_EXPENSES_SQL = "SELECT * FROM expenses WHERE status = 'active'"

LOOKUP_PRODUCTS_SQL = f"""
WITH r AS (
  SELECT CASE WHEN regexp_full_match({body_sql('id')}, '[+-]?[0-9]+')
              THEN TRY_CAST({body_sql('id')} AS BIGINT) END AS id,
         {body_sql('barcode')} AS barcode
  FROM form_posts WHERE form = 'product_edit')
SELECT * FROM products
WHERE id IN (SELECT id FROM r WHERE id IS NOT NULL)
   OR barcode IN (SELECT barcode FROM r WHERE barcode IS NOT NULL)
"""

ALERT_RECIPIENTS_SQL = """
WITH e AS (SELECT DISTINCT email FROM admins
           WHERE (role = 'admin' AND COALESCE(is_active, false)) OR role = 'manager')
SELECT COALESCE(string_agg(email, ', ' ORDER BY email), '') AS recipients,
       COUNT(*) AS recipient_count FROM e
"""

TABLE_SEARCH_TEXT = "Biscuit 20"

TABLE_SEARCH_SQL = """
SELECT * FROM products
WHERE (COALESCE(contains(lower(name), 'biscuit'), false) OR COALESCE(contains(lower(barcode), 'biscuit'), false)
       OR COALESCE(contains(lower(status), 'biscuit'), false))
  AND (COALESCE(contains(lower(name), '20'), false) OR COALESCE(contains(lower(barcode), '20'), false)
       OR COALESCE(contains(lower(status), '20'), false))
"""

LINE_DETAILS_SQL = """
SELECT l.id, l.sale_id, l.product_id, p.name, p.image, l.quantity, l.apply_to, l.selling_price,
       CAST(l.quantity * l.selling_price AS DECIMAL(20,2)) AS line_total
FROM checkout_lines l JOIN products p ON l.product_id = p.id ORDER BY l.id DESC
"""

PURCHASE_HISTORY_SQL = """
SELECT u.*, p.name, p.image FROM purchases u JOIN products p ON u.product_id = p.id ORDER BY u.id DESC
"""

PROMO_CATALOG_SQL = """
SELECT m.*, p.name, p.image FROM product_promos m JOIN products p ON m.product_id = p.id
ORDER BY m.id DESC
"""

SORTED_PAGE_SQL = """
SELECT * FROM (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY id DESC) AS BIGINT) AS row_no FROM products)
WHERE row_no BETWEEN {lo} AND {hi} ORDER BY row_no
"""

MASKED_CONTACTS_SQL = """
SELECT id, fullname, phone,
       CASE WHEN strpos(email, '@') > 0 THEN
         left(split_part(email, '@', 1), 2) || '***' || right(split_part(email, '@', 1), 3) || '@'
         || substr(email, strpos(email, '@') + 1) END AS masked_email
FROM admins
"""


SUPPLIER_LISTING_SQL = """
SELECT s.*, p.name AS product_name FROM suppliers s LEFT JOIN products p ON p.id = s.product_id
ORDER BY s.id DESC
"""


def sorted_page_sql(page: int = 1, size: int = 10) -> str:
    return SORTED_PAGE_SQL.format(lo=(page - 1) * size + 1, hi=page * size)


def inventory_summary_sql(as_of: datetime = DEFAULT_AS_OF) -> str:
    return INVENTORY_SUMMARY_SQL.format(as_of=as_of.isoformat(sep=" "))


def cashier_daily_sales(spark: SparkSession, folder: str, day=None, user_id=None) -> DataFrame:
    return cashier.cashier_daily_sales(ShopTables(spark, folder).checkouts, day, user_id)


def cashier_payment_mix(spark: SparkSession, folder: str, day=None, user_id=None) -> DataFrame:
    return cashier.cashier_payment_mix(ShopTables(spark, folder).checkouts, day, user_id)


def cashier_held_carts(spark: SparkSession, folder: str, day=None, user_id=None) -> DataFrame:
    return cashier.cashier_held_carts(ShopTables(spark, folder).hold_carts, day, user_id)


def category_profit(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return rankings.category_profit(t.categories, t.products, t.checkout_lines)


def product_profit(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return rankings.product_profit(t.products, t.categories, t.checkout_lines)


def category_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return rankings.category_product_counts(t.categories, t.products)


def staff_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.staff_by_role(ShopTables(spark, folder).admins)


def entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return rankings.entity_counts(t.products, t.product_promos, t.admins, t.hold_carts,
                                  t.suppliers, t.categories)


def stock_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.stock_alert_counts(ShopTables(spark, folder).products)


def top_products(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    t = ShopTables(spark, folder)
    return rankings.top_products(t.checkout_lines, t.products, k)


def top_stocked(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return rankings.top_stocked(ShopTables(spark, folder).products, k)


def top_margin(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return rankings.top_margin(ShopTables(spark, folder).products, k)


def inventory_summary(spark: SparkSession, folder: str,
                      as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, folder)
    return rankings.inventory_summary(t.products, t.product_promos, as_of)


def stock_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.stock_status_mix(ShopTables(spark, folder).products)


def visible_products(spark: SparkSession, folder: str, role: str | None = "cashier") -> DataFrame:
    return listings.visible_products(ShopTables(spark, folder).products, role)


def completed_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    return listings.completed_checkouts(ShopTables(spark, folder).checkouts)


def active_expenses(spark: SparkSession, folder: str) -> DataFrame:
    return listings.active_expenses(ShopTables(spark, folder).expenses)


def lookup_products(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return listings.lookup_products(t.form_posts, t.products)


def alert_recipients(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return listings.alert_recipients(ShopTables(spark, folder).admins, strict)


def table_search(spark: SparkSession, folder: str, text: str = TABLE_SEARCH_TEXT) -> DataFrame:
    return listings.table_search(ShopTables(spark, folder).products, text,
                                 ["name", "barcode", "status"])


def line_details(spark: SparkSession, folder: str, sale_id: int | None = None) -> DataFrame:
    t = ShopTables(spark, folder)
    return listings.line_details(t.checkout_lines, t.products, sale_id)


def purchase_history(spark: SparkSession, folder: str, product_id: int | None = None) -> DataFrame:
    t = ShopTables(spark, folder)
    return listings.purchase_history(t.purchases, t.products, product_id)


def promo_catalog(spark: SparkSession, folder: str, product_id: int | None = None) -> DataFrame:
    t = ShopTables(spark, folder)
    return listings.promo_catalog(t.product_promos, t.products, product_id)


def sorted_page(spark: SparkSession, folder: str, page: int = 1, size: int = 10) -> DataFrame:
    return listings.sorted_page(ShopTables(spark, folder).products, page, size)


def supplier_listing(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return listings.supplier_listing(t.suppliers, t.products)


def masked_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return listings.masked_contacts(ShopTables(spark, folder).admins)


def last_login(spark: SparkSession, folder: str) -> DataFrame:
    return listings.last_login(ShopTables(spark, folder).admins)


def _stored_products(spark: SparkSession, folder: str, store: str | None) -> BlockTable:
    """The product table stored in blocks in ``store``, or in a new place if that is not given."""
    known = BlockTable(spark, store or f"{shared_work_dir(spark)}/products-{uuid.uuid4().hex}", "products",
                       searched=("name", "barcode", "status"))
    if not store:
        known.load(ShopTables(spark, folder).products)
    return known


def stored_page(spark: SparkSession, folder: str, page: int = 1, size: int = 10, store: str | None = None) -> DataFrame:
    """One page of the product listing, read from the blocks that it lies in."""
    return _stored_products(spark, folder, store).page(page, size)


def stored_search(spark: SparkSession, folder: str, text: str = TABLE_SEARCH_TEXT, store: str | None = None) -> DataFrame:
    """The products that match a search, found by the pieces of its words."""
    return _stored_products(spark, folder, store).search(text)


def stored_edits(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The catalogue after the folder's product edits, of which only touched blocks are written."""
    known, posts = _stored_products(spark, folder, store), ShopTables(spark, folder).form_posts
    edits = forms.matched_product_edits(posts, known.rows())
    known.rewrite(edits, lambda rows: forms.edited_catalogue(forms.apply_product_edits(posts, rows), rows))
    return known.rows().select("id", "name", "category_id", "unit_per_carton", "carton_cost_price", "carton_selling_price",
                               "unit_cost_price", "unit_selling_price", "threshold", "status", "updated_at")
