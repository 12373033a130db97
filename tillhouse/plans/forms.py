"""Jobs over staff form posts: validation, quarantine, admissions, edits and postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import empty_like
from tillhouse.functions.rules import ISO_DATE, sql_errors, sql_field
from tillhouse.operators import alerts, forms, inventory, listings, quality, tables
from tillhouse.plans import DEFAULT_AS_OF
from tillhouse.sources import SHOP_TABLES, ShopTables, load_tables as _load_tables, read_if_written, write_batch, write_table

_PROMO_ORDER_SQL = (
    f"CASE WHEN regexp_full_match({sql_field('start_at')}, '{ISO_DATE}') "
    f"AND regexp_full_match({sql_field('end_at')}, '{ISO_DATE}') "
    f"AND TRY_CAST(replace({sql_field('end_at')}, 'T', ' ') AS TIMESTAMP) "
    f"<= TRY_CAST(replace({sql_field('start_at')}, 'T', ' ') AS TIMESTAMP) "
    f"THEN 'end_at_not_after_start' END")


def _validation_sql(forms_: tuple[str, ...], rules, extra=None, key_cols: str = "post_id") -> str:
    names = ", ".join(f"'{f}'" for f in forms_)
    return f"""
SELECT {key_cols}, len(e) = 0 AS is_valid, e AS errors, e[1] AS first_error
FROM (SELECT {key_cols}, {sql_errors(rules, extra)} AS e FROM form_posts WHERE form IN ({names}))
"""


VALIDATE_PRODUCTS_SQL = _validation_sql(("product", "product_edit"), quality.PRODUCT_RULES)
VALIDATE_PURCHASES_SQL = _validation_sql(("purchase",), quality.PURCHASE_RULES)
VALIDATE_PROMOS_SQL = _validation_sql(("promo", "promo_edit"), quality.PROMO_RULES, [_PROMO_ORDER_SQL])
VALIDATE_EXPENSES_SQL = _validation_sql(("expense",), quality.EXPENSE_RULES)
VALIDATE_SUPPLIERS_SQL = _validation_sql(("supplier",), quality.SUPPLIER_RULES)
VALIDATE_CATEGORIES_SQL = _validation_sql(("category",), quality.CATEGORY_RULES)
VALIDATE_STAFF_SQL = f"""
SELECT post_id, len(e) = 0 AS is_valid, e AS errors, e[1] AS first_error
FROM (SELECT post_id, CASE WHEN form = 'staff' THEN {sql_errors(quality.staff_rules('signup'))}
                           ELSE {sql_errors(quality.staff_rules('update'))} END AS e
      FROM form_posts WHERE form IN ('staff', 'staff_update'))
"""


def _quarantine_sql() -> str:
    arms = []
    for form, (rules, extra) in quality.FORM_RULES.items():
        extra_sql = [_PROMO_ORDER_SQL for x in extra if x == "promo_order"]
        arms.append(f"WHEN form = '{form}' THEN {sql_errors(rules, extra_sql)}")
    return f"""
SELECT post_id, form, len(e) = 0 AS is_valid, e AS errors, e[1] AS first_error
FROM (SELECT post_id, form,
             CASE WHEN NOT (json_valid(body) AND json_type(body::JSON) = 'OBJECT') THEN ['malformed_body']
                  {' '.join(arms)} ELSE ['unknown_form'] END AS e
      FROM form_posts)
"""


QUARANTINE_FORM_POSTS_SQL = _quarantine_sql()


def _constraint_sql() -> str:
    parts = []
    for table, col in quality.UNIQUE:
        parts.append(f"SELECT '{table}', '{col}_unique', id FROM {table} WHERE {col} IN "
                     f"(SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)")
    for table, col, allowed in quality.CHECKS:
        vals = ", ".join(f"'{v}'" for v in allowed)
        parts.append(f"SELECT '{table}', '{col}_check', id FROM {table} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN ({vals})")
    for table, col, limit in quality.LENGTHS:
        parts.append(f"SELECT '{table}', '{col}_length', id FROM {table} WHERE length({col}) > {limit}")
    for table, col, target in quality.FOREIGN_KEYS:
        parts.append(f"SELECT '{table}', '{col}_fk', id FROM {table} t WHERE {col} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {target} x WHERE x.id = t.{col})")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT col0 AS table_name, col1 AS constraint_name, col2 AS row_id FROM ({body}) v(col0, col1, col2)"


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()

LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, true AS conforms FROM {t}" for t in SHOP_TABLES)

NORMALIZE_CATALOG_SQL = f"""
SELECT post_id, form,
       lower(CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN
             CASE WHEN form = 'product' THEN {sql_field('pName')} ELSE {sql_field('category')} END END)
         AS normalized_name
FROM form_posts WHERE form IN ('product', 'category')
"""

_ID = f"""CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                AND regexp_full_match({sql_field('id')}, '[+-]?[0-9]+')
           THEN TRY_CAST({sql_field('id')} AS BIGINT) END"""

SOFT_DELETE_EXPENSES_SQL = f"""
WITH r AS (SELECT DISTINCT {_ID} AS id FROM form_posts WHERE form = 'expense_delete')
SELECT e.id, CASE WHEN e.id IN (SELECT id FROM r WHERE id IS NOT NULL) THEN 'in_active' ELSE e.status END AS status
FROM expenses e
"""

DELETE_CATEGORIES_SQL = f"""
WITH r AS (SELECT DISTINCT {_ID} AS category_id FROM form_posts WHERE form = 'category_delete')
SELECT category_id,
       CASE WHEN category_id NOT IN (SELECT id FROM categories) THEN 'unknown'
            WHEN category_id IN (SELECT category_id FROM products WHERE category_id IS NOT NULL) THEN 'blocked'
            ELSE 'deleted' END AS verdict
FROM r WHERE category_id IS NOT NULL
"""

REMOVE_STAFF_SQL = """
WITH c AS (SELECT id FROM admins WHERE is_active = false),
b AS (SELECT c.id, (c.id IN (SELECT user_id FROM expenses WHERE user_id IS NOT NULL)
                    OR c.id IN (SELECT user_id FROM hold_carts WHERE user_id IS NOT NULL)) AS blocked FROM c)
SELECT b.id AS staff_id, CASE WHEN blocked THEN 'blocked' ELSE 'removed' END AS verdict,
       CASE WHEN blocked THEN 0 ELSE (SELECT COUNT(*) FROM checkouts k WHERE k.user_id = b.id) END AS removed_checkouts,
       CASE WHEN blocked THEN 0 ELSE (SELECT COUNT(*) FROM checkout_lines l JOIN checkouts k ON l.sale_id = k.id
                                      WHERE k.user_id = b.id) END AS removed_lines
FROM b
"""

PROMO_ADMISSION_SQL = f"""
WITH v AS ({VALIDATE_PROMOS_SQL}),
p AS (SELECT f.post_id, f.form, f.posted_at,
             CASE WHEN regexp_full_match({sql_field('product_id')}, '[+-]?[0-9]+')
                  THEN TRY_CAST({sql_field('product_id')} AS BIGINT) END AS product_id
      FROM form_posts f JOIN v ON v.post_id = f.post_id WHERE v.is_valid),
b AS (SELECT p.*, EXISTS (SELECT 1 FROM product_promos m WHERE m.product_id = p.product_id
                          AND m.end_at > p.posted_at) AS busy FROM p)
SELECT post_id, form, product_id, busy, CASE WHEN form = 'promo' THEN NOT busy ELSE busy END AS accepted FROM b
"""

RECORD_EXPENSES_SQL = f"""
WITH v AS ({VALIDATE_EXPENSES_SQL}),
p AS (SELECT f.*, TRY_CAST(TRY_CAST({sql_field('amount')} AS DECIMAL(38,18)) AS DECIMAL(10,2)) AS amount
      FROM form_posts f JOIN v ON v.post_id = f.post_id WHERE v.is_valid)
SELECT post_id, (SELECT MAX(id) FROM expenses) + ROW_NUMBER() OVER (ORDER BY posted_at, post_id) AS id,
       user_id, {sql_field('reason')} AS reason, amount, 'active' AS status,
       CAST(replace({sql_field('spent_at')}, 'T', ' ') AS TIMESTAMP) AS created_at
FROM p WHERE amount IS NOT NULL
"""

ADMIT_NEW_PRODUCTS_SQL = f"""
WITH v AS ({VALIDATE_PRODUCTS_SQL}),
p AS (SELECT f.post_id, f.posted_at, v.is_valid, lower({sql_field('pName', 'f.body')}) AS name
      FROM form_posts f JOIN v ON v.post_id = f.post_id WHERE f.form = 'product'),
j AS (SELECT p.*, name IN (SELECT lower(name) FROM products) AS ex FROM p),
k AS (SELECT j.*, CASE WHEN NOT is_valid THEN 'invalid' WHEN ex THEN 'exists'
                       WHEN EXISTS (SELECT 1 FROM j e WHERE e.is_valid AND e.name = j.name
                                    AND (e.posted_at, e.post_id) < (j.posted_at, j.post_id)) THEN 'duplicate_in_batch'
                       ELSE 'added' END AS verdict FROM j),
n AS (SELECT post_id, (SELECT MAX(id) FROM products) + ROW_NUMBER() OVER (ORDER BY posted_at, post_id) AS product_id
      FROM k WHERE verdict = 'added')
SELECT k.post_id, k.verdict, k.name, n.product_id, lpad(CAST(n.product_id AS VARCHAR), 10, '0') AS barcode
FROM k LEFT JOIN n ON n.post_id = k.post_id
"""

ADMIT_NEW_STAFF_SQL = f"""
WITH v AS ({VALIDATE_STAFF_SQL}),
p AS (SELECT f.post_id, f.posted_at, v.is_valid, {sql_field('email', 'f.body')} AS email,
             {sql_field('mobile', 'f.body')} AS mobile
      FROM form_posts f JOIN v ON v.post_id = f.post_id WHERE f.form = 'staff'),
j AS (SELECT p.*, COALESCE(email IN (SELECT email FROM admins WHERE email IS NOT NULL), false)
                  OR COALESCE(mobile IN (SELECT phone FROM admins WHERE phone IS NOT NULL), false) AS ex FROM p),
k AS (SELECT j.*, CASE WHEN NOT is_valid THEN 'invalid' WHEN ex THEN 'exists'
                       WHEN EXISTS (SELECT 1 FROM j e WHERE e.is_valid AND NOT e.ex
                                    AND (e.email = j.email OR e.mobile = j.mobile)
                                    AND (e.posted_at, e.post_id) < (j.posted_at, j.post_id)) THEN 'duplicate_in_batch'
                       ELSE 'added' END AS verdict FROM j),
n AS (SELECT post_id, (SELECT MAX(id) FROM admins) + ROW_NUMBER() OVER (ORDER BY posted_at, post_id) AS staff_id
      FROM k WHERE verdict = 'added')
SELECT k.post_id, k.verdict, n.staff_id FROM k LEFT JOIN n ON n.post_id = k.post_id
"""

def _int_sql(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '[+-]?(0|[1-9][0-9]*)') THEN TRY_CAST({v} AS BIGINT) END"


def _money_sql(v: str) -> str:
    return f"TRY_CAST(TRY_CAST({v} AS DECIMAL(38,18)) AS DECIMAL(10,2))"


APPLY_PRODUCT_EDITS_SQL = f"""
WITH v AS ({VALIDATE_PRODUCTS_SQL}),
e AS (SELECT f.post_id, f.posted_at,
             CASE WHEN regexp_full_match({sql_field('id', 'f.body')}, '[+-]?[0-9]+')
                  THEN TRY_CAST({sql_field('id', 'f.body')} AS BIGINT) END AS pid,
             {sql_field('barcode', 'f.body')} AS barcode, {sql_field('pName', 'f.body')} AS name,
             {_int_sql(sql_field('category', 'f.body'))} AS category_id,
             CAST({_int_sql(sql_field('unitPerCarton', 'f.body'))} AS INTEGER) AS unit_per_carton,
             {_money_sql(sql_field('cartonCostPrice', 'f.body'))} AS carton_cost_price,
             {_money_sql(sql_field('cartonSellingPrice', 'f.body'))} AS carton_selling_price,
             {_money_sql(sql_field('unitCostPrice', 'f.body'))} AS unit_cost_price,
             {_money_sql(sql_field('unitSellingPrice', 'f.body'))} AS unit_selling_price,
             CAST({_int_sql(sql_field('treshold', 'f.body'))} AS INTEGER) AS threshold,
             {sql_field('status', 'f.body')} AS status
      FROM form_posts f JOIN v ON v.post_id = f.post_id WHERE f.form = 'product_edit' AND v.is_valid),
m AS (SELECT e.* FROM e JOIN products p ON p.id = e.pid AND p.barcode = e.barcode),
w AS (SELECT * FROM m QUALIFY ROW_NUMBER() OVER (PARTITION BY pid ORDER BY posted_at DESC, post_id DESC) = 1)
SELECT p.id,
       CASE WHEN w.pid IS NULL THEN p.name ELSE w.name END AS name,
       COALESCE(w.category_id, p.category_id) AS category_id,
       CASE WHEN w.pid IS NULL THEN p.unit_per_carton ELSE w.unit_per_carton END AS unit_per_carton,
       CASE WHEN w.pid IS NULL THEN p.carton_cost_price ELSE w.carton_cost_price END AS carton_cost_price,
       CASE WHEN w.pid IS NULL THEN p.carton_selling_price ELSE w.carton_selling_price END AS carton_selling_price,
       CASE WHEN w.pid IS NULL THEN p.unit_cost_price ELSE w.unit_cost_price END AS unit_cost_price,
       CASE WHEN w.pid IS NULL THEN p.unit_selling_price ELSE w.unit_selling_price END AS unit_selling_price,
       CASE WHEN w.pid IS NULL THEN p.threshold ELSE w.threshold END AS threshold,
       CASE WHEN w.status IN ('active', 'inactive') THEN w.status ELSE p.status END AS status,
       CASE WHEN w.pid IS NULL THEN p.updated_at ELSE w.posted_at END AS updated_at
FROM products p LEFT JOIN w ON w.pid = p.id
"""

POST_DELIVERIES_SQL = f"""
WITH v AS ({VALIDATE_PURCHASES_SQL}),
p AS (SELECT f.post_id, f.posted_at, v.first_error, f.body,
             CASE WHEN regexp_full_match({sql_field('product_id', 'f.body')}, '[+-]?[0-9]+')
                  THEN TRY_CAST({sql_field('product_id', 'f.body')} AS BIGINT) END AS product_id
      FROM form_posts f JOIN v ON v.post_id = f.post_id),
j AS (SELECT p.*, x.unit_per_carton, x.unit_cost_price, x.id IS NOT NULL AS known
      FROM p LEFT JOIN products x ON x.id = p.product_id),
f AS (SELECT j.*, TRY_CAST({sql_field('carton', 'j.body')} AS INTEGER) AS cartons,
             CAST(CASE WHEN regexp_full_match({sql_field('units_per_carton', 'j.body')}, '[+-]?(0|[1-9][0-9]*)')
                        AND TRY_CAST({sql_field('units_per_carton', 'j.body')} AS INTEGER) >= 1
                       THEN TRY_CAST({sql_field('units_per_carton', 'j.body')} AS INTEGER)
                       ELSE COALESCE(unit_per_carton, 1) END AS INTEGER) AS units_per_carton,
             TRY_CAST(TRY_CAST({sql_field('unit_cost_price', 'j.body')} AS DECIMAL(38,18)) AS DECIMAL(10,2)) AS unit_cost
      FROM j),
k AS (SELECT f.*, COALESCE(first_error, CASE WHEN NOT known THEN 'unknown_product' END,
                           CASE WHEN CAST(cartons AS HUGEINT) * units_per_carton < 2147483648
                                 AND CAST(cartons AS DOUBLE) * units_per_carton * unit_cost < 100000000
                                THEN 'accepted' ELSE 'too_large' END) AS verdict FROM f),
a AS (SELECT post_id, (SELECT MAX(id) FROM purchases) + ROW_NUMBER() OVER (ORDER BY posted_at, post_id) AS purchase_id,
             cartons, units_per_carton, unit_cost, unit_cost_price
      FROM k WHERE verdict = 'accepted')
SELECT k.post_id, k.verdict, a.purchase_id, k.product_id, a.cartons, a.units_per_carton, a.unit_cost,
       CAST(a.cartons AS BIGINT) * a.units_per_carton AS quantity,
       CAST(CAST(a.cartons AS BIGINT) * a.units_per_carton * a.unit_cost AS DECIMAL(20,2)) AS total_cost,
       CASE WHEN a.unit_cost > a.unit_cost_price THEN 'increase'
            WHEN a.unit_cost < a.unit_cost_price THEN 'decrease' END AS cost_direction
FROM k LEFT JOIN a ON a.post_id = k.post_id
"""


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_products(ShopTables(spark, folder).form_posts)


def validate_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_purchases(ShopTables(spark, folder).form_posts)


def validate_promos(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_promos(ShopTables(spark, folder).form_posts)


def validate_expenses(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_expenses(ShopTables(spark, folder).form_posts)


def validate_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_suppliers(ShopTables(spark, folder).form_posts)


def validate_staff(spark: SparkSession, folder: str, mode: str | None = None) -> DataFrame:
    return quality.validate_staff(ShopTables(spark, folder).form_posts, mode)


def validate_categories(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_categories(ShopTables(spark, folder).form_posts)


def quarantine_form_posts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every post judged; with ``out`` clean posts go to one table per form (a ``form=``
    partition each) and rejected posts with their errors to a quarantine table."""
    t = ShopTables(spark, folder)
    judged = quality.quarantine_form_posts(t.form_posts)
    if out:
        staged = spark.read.parquet(write_table(judged, out, "form_post_verdicts"))
        posts = t.form_posts.join(staged.select("post_id", "is_valid", "errors"), "post_id")
        write_table(posts.filter("is_valid").drop("is_valid", "errors"), out, "clean_form_posts",
                    partition_by=["form"])
        write_table(posts.filter(~F.col("is_valid")).drop("is_valid"), out, "quarantined_form_posts")
        return staged
    return judged


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return quality.constraint_violations({name: t[name] for name in SHOP_TABLES})


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Check and register every shop table of ``folder``; fails listing non-conforming ones."""
    return _load_tables(spark, folder, fail_on_mismatch=True)


def normalize_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return forms.normalize_catalog(ShopTables(spark, folder).form_posts)


def soft_delete_expenses(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, folder)
    statuses = forms.soft_delete_expenses(t.form_posts, t.expenses)
    if out:
        write_table(forms.soft_deleted_table(t.expenses, statuses), out, "expenses")
    return statuses


def delete_categories(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, folder)
    verdicts = forms.delete_categories(t.form_posts, t.categories, t.products)
    if out:
        verdicts = spark.read.parquet(write_table(verdicts, out, "category_delete_verdicts"))
        asked = verdicts.filter(F.col("verdict") != "unknown").select(F.col("category_id").alias("id"))
        kept, _ = tables.delete_restricted(t.categories, asked, [(t.products, "category_id")])
        write_table(kept, out, "categories")
    return verdicts


def remove_staff(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, folder)
    verdicts = forms.remove_staff(t.admins, t.expenses, t.hold_carts, t.checkouts, t.checkout_lines)
    if out:
        verdicts = spark.read.parquet(write_table(verdicts, out, "staff_removal_verdicts"))
        admins, heads, lines = forms.after_staff_removal(verdicts, t.admins, t.checkouts,
                                                         t.checkout_lines)
        write_table(admins, out, "admins")
        write_table(heads, out, "checkouts")
        write_table(lines, out, "checkout_lines")
    return verdicts


def promo_admission(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return forms.promo_admission(t.form_posts, t.product_promos)


def record_expenses(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """New expense rows from valid expense posts; with ``out`` they are appended to the
    expense table there and refused posts kept in a quarantine table."""
    t = ShopTables(spark, folder)
    rows, refused = forms.record_expenses(t.form_posts, t.expenses)
    if out:
        rows = spark.read.parquet(write_table(rows, out, "recorded_expenses"))
        write_table(t.expenses.unionByName(rows.drop("post_id")), out, "expenses")
        write_table(refused, out, "refused_expense_posts")
    return rows


def apply_product_edits(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, folder)
    edited = forms.apply_product_edits(t.form_posts, t.products)
    if out:
        write_table(forms.edited_catalogue(edited, t.products), out, "products")
    return edited


def admit_new_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, folder)
    admitted = forms.admit_new_products(t.form_posts, t.products)
    if out:
        admitted = spark.read.parquet(write_table(admitted, out, "product_admissions"))
        write_table(t.products.unionByName(forms.new_product_rows(admitted)), out, "products")
        write_table(admitted.filter(F.col("verdict") != "added"), out, "refused_product_posts")
    return admitted.select("post_id", "verdict", "name", "product_id", "barcode")


def admit_new_staff(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, folder)
    admitted = forms.admit_new_staff(t.form_posts, t.admins)
    if out:
        admitted = spark.read.parquet(write_table(admitted, out, "staff_admissions"))
        write_table(t.admins.unionByName(forms.new_staff_rows(admitted)), out, "admins")
        write_table(admitted.filter(F.col("verdict") != "added"), out, "refused_staff_posts")
    return admitted.select("post_id", "verdict", "staff_id")


def upsert_company(spark: SparkSession, folder: str, company: DataFrame | None = None,
                   out: str | None = None) -> DataFrame:
    """Company profiles after upserting one profile per company named by staff.

    ``company`` is the existing profile table (empty when the shop has none
    yet).  Each profile is keyed by its id and linked to its owner.
    """
    from tillhouse.sources.schemas import COMPANY
    t = ShopTables(spark, folder)
    target = company if company is not None else empty_like(spark, COMPANY)
    result = tables.upsert(target, forms.company_requests(t.admins), ["id"])
    if out:
        write_table(result, out, "company")
    return result


def staff_company(spark: SparkSession, folder: str) -> DataFrame:
    """Each staff member with their shop's profile, or the placeholder company 0.

    Profiles come from the folder's company table, or without one from the staff themselves.
    """
    stored = read_if_written(spark, folder, "company")
    profiles = upsert_company(spark, folder) if stored is None else stored
    return listings.staff_company(ShopTables(spark, folder).admins, profiles)


def post_deliveries(spark: SparkSession, folder: str, out: str | None = None,
                    user_id: int | None = None, batch: str = "post_deliveries") -> DataFrame:
    """Delivery posts judged and posted.

    With ``out``: accepted deliveries are appended to purchases, their units
    added to stock, each booked as an active expense, cost rises alerted, the
    low-stock sweep run on the new stock, and refused posts quarantined.  The
    alerts go to the notifications partition named by ``batch``, which a re-run
    replaces.
    """
    t = ShopTables(spark, folder)
    posted = forms.post_deliveries(t.form_posts, t.products, t.purchases)
    if out:
        posted = spark.read.parquet(write_table(posted, out, "delivery_posts"))
        acc = posted.filter(F.col("verdict") == "accepted")
        new_rows = forms.delivery_rows(posted)
        purchases = t.purchases.unionByName(new_rows)
        write_table(purchases, out, "purchases")
        stock = inventory.receive_purchases(t.products, new_rows)
        products = t.products.drop("quantity").join(stock, "id").withColumn(
            "quantity", F.col("quantity").cast("int")).select(*t.products.columns)
        swept = inventory.stock_transitions(products)
        write_table(inventory.flip_latches(products, swept), out, "products")
        booked = forms.delivery_expenses(posted, user_id)
        expenses = forms.next_ids(booked, t.expenses, ["created_at", "reason"], out="id")
        write_table(t.expenses.unionByName(expenses.select(*t.expenses.columns)), out, "expenses")
        catalogue = t.products.select(F.col("id").alias("product_id"), F.col("unit_cost_price").alias("old_cost"))
        rises = acc.filter(F.col("cost_direction") == "increase").join(catalogue, "product_id").select(
            "purchase_id", "product_id", "old_cost",
            F.col("unit_cost").alias("new_cost"), F.col("cost_direction").alias("direction"))
        write_batch(alerts.union_alerts([alerts.cost_rise_alerts(rises, new_rows),
                                         alerts.stock_transition_alerts(swept, DEFAULT_AS_OF)]),
                    out, "notifications", batch)
        write_table(posted.filter(F.col("verdict") != "accepted"), out, "refused_delivery_posts")
    return posted.drop("posted_at", "user_id", "_supplier")


def admit_new_suppliers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Register supplier posts with the product they supply."""
    t = ShopTables(spark, folder)
    admitted = forms.admit_new_suppliers(t.form_posts, t.suppliers, t.products)
    if out:
        admitted = spark.read.parquet(write_table(admitted, out, "supplier_admissions"))
        write_table(t.suppliers.unionByName(forms.new_supplier_rows(admitted)), out, "suppliers")
        write_table(admitted.filter("verdict <> 'added'"), out, "refused_supplier_posts")
    return admitted.drop("posted_at")


def admit_new_categories(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Add categories from form posts, refusing names already taken."""
    t = ShopTables(spark, folder)
    admitted = forms.admit_new_categories(t.form_posts, t.categories)
    if out:
        admitted = spark.read.parquet(write_table(admitted, out, "category_admissions"))
        write_table(t.categories.unionByName(forms.new_category_rows(admitted)), out, "categories")
        write_table(admitted.filter("verdict <> 'added'"), out, "refused_category_posts")
    return admitted.drop("posted_at")
