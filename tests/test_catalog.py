from decimal import Decimal

import pytest

from tillhouse.operators import listings
from tillhouse.plans import catalog

from tests.conftest import assert_matches_sql, rows

CASES = [
    ("cashier_daily_sales", catalog.CASHIER_DAILY_SALES_SQL, False),
    ("cashier_payment_mix", catalog.CASHIER_PAYMENT_MIX_SQL, False),
    ("cashier_held_carts", catalog.CASHIER_HELD_CARTS_SQL, False),
    ("category_profit", catalog.CATEGORY_PROFIT_SQL, True),
    ("product_profit", catalog.PRODUCT_PROFIT_SQL, True),
    ("category_product_counts", catalog.CATEGORY_PRODUCT_COUNTS_SQL, True),
    ("staff_by_role", catalog.STAFF_BY_ROLE_SQL, False),
    ("entity_counts", catalog.ENTITY_COUNTS_SQL, False),
    ("stock_alert_counts", catalog.STOCK_ALERT_COUNTS_SQL, False),
    ("top_products", catalog.TOP_PRODUCTS_SQL, True),
    ("top_stocked", catalog.TOP_STOCKED_SQL, True),
    ("top_margin", catalog.TOP_MARGIN_SQL, True),
    ("inventory_summary", catalog.inventory_summary_sql(), False),
    ("stock_status_mix", catalog.STOCK_STATUS_MIX_SQL, True),
    ("visible_products", catalog.VISIBLE_PRODUCTS_SQL, False),
    ("completed_checkouts", catalog.COMPLETED_CHECKOUTS_SQL, False),
    ("active_expenses", catalog.ACTIVE_EXPENSES_SQL, False),
    ("lookup_products", catalog.LOOKUP_PRODUCTS_SQL, False),
    ("alert_recipients", catalog.ALERT_RECIPIENTS_SQL, False),
    ("table_search", catalog.TABLE_SEARCH_SQL, False),
    ("line_details", catalog.LINE_DETAILS_SQL, True),
    ("purchase_history", catalog.PURCHASE_HISTORY_SQL, True),
    ("promo_catalog", catalog.PROMO_CATALOG_SQL, True),
    ("sorted_page", catalog.sorted_page_sql(), True),
    ("masked_contacts", catalog.MASKED_CONTACTS_SQL, False),
    ("supplier_listing", catalog.SUPPLIER_LISTING_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, duck, name, sql, ordered):
    assert_matches_sql(getattr(catalog, name)(spark, folder), duck, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_folder, name, sql, ordered):
    from tests.conftest import duck_for
    assert_matches_sql(getattr(catalog, name)(spark, odd_folder), duck_for(odd_folder), sql,
                       ordered=ordered)


def test_masked_email_examples(spark):
    # made-up staff contacts for the test
    df = spark.createDataFrame([(1, "a", "1", "storekeeper@example.com"), (2, "b", "2", "ab@example.com"),
                                (3, "c", "3", "no-at-sign"), (4, "d", "4", "x@y@z")],
                               "id bigint, fullname string, phone string, email string")
    got = {r["id"]: r["masked_email"] for r in rows(listings.masked_contacts(df))}
    assert got == {1: "st***per@example.com", 2: "ab***ab@example.com", 3: None, 4: "x***x@y@z"}


def test_table_search_laws(spark, folder):
    products = spark.read.parquet(f"{folder}/products.parquet")
    cols = ["name", "barcode", "status"]
    a = {r["id"] for r in rows(listings.table_search(products, "biscuit 20", cols))}
    b = {r["id"] for r in rows(listings.table_search(products, "20  BISCUIT", cols))}
    assert a == b and a
    assert listings.table_search(products, "   ", cols).count() == products.count()


def test_sorted_page_past_the_end(spark, folder):
    products = spark.read.parquet(f"{folder}/products.parquet")
    n = products.count()
    assert listings.sorted_page(products, page=n + 1, size=1).count() == 0
    last = rows(listings.sorted_page(products, page=1, size=3))
    assert [r["row_no"] for r in last] == [1, 2, 3]


def test_staff_company_placeholder(spark):
    admins = spark.createDataFrame([(1, "a", "admin", 5), (2, "b", "staff", 0), (3, "c", "staff", 9)],
                                   "id bigint, fullname string, role string, company_id bigint")
    company = spark.createDataFrame([(5, "kiosk", None, None)],
                                    "id bigint, name string, email string, location string")
    got = {r["id"]: (r["company_id"], r["company_name"]) for r in rows(listings.staff_company(admins, company))}
    assert got == {1: (5, "kiosk"), 2: (0, "company"), 3: (0, "company")}


def test_date_labels(spark):
    from datetime import datetime
    from tillhouse.functions.text import day_label, ordinal_day_label
    df = spark.createDataFrame([(datetime(2025, 3, 1, 13, 5),), (datetime(2025, 3, 2, 9, 0),),
                                (datetime(2025, 3, 11, 0, 0),), (datetime(2025, 3, 23, 12, 0),)],
                               "t timestamp_ntz")
    got = rows(df.select(ordinal_day_label("t").alias("o"), day_label("t").alias("d")))
    assert [r["o"] for r in got] == ["1st-March-2025, 1:05 PM", "2nd-March-2025, 9:00 AM",
                                     "11th-March-2025, 12:00 AM", "23rd-March-2025, 12:00 PM"]
    assert got[1]["d"] == "Mar-02-2025"


def test_last_login_takes_the_later_of_stored_and_logged(spark):
    from datetime import datetime
    admins = spark.createDataFrame([(1, "a", datetime(2025, 1, 1)), (2, "b", None), (3, "c", datetime(2025, 3, 1))],
                                   "id bigint, username string, last_login timestamp_ntz")
    logins = spark.createDataFrame([(1, datetime(2025, 2, 1)), (1, datetime(2024, 1, 1)), (2, datetime(2025, 1, 5))],
                                   "user_id bigint, ts timestamp_ntz")
    got = {r["id"]: r["last_login"] for r in rows(listings.last_login(admins, logins))}
    assert got == {1: datetime(2025, 2, 1), 2: datetime(2025, 1, 5), 3: datetime(2025, 3, 1)}
    plain = {r["id"]: r["last_login_label"] for r in rows(listings.last_login(admins))}
    assert plain[1] == "2025-Jan-01 00:00:00" and plain[2] is None


def test_company_profiles_against_brute_force(spark, folder):
    from tillhouse.plans import forms
    admins = rows(spark.read.parquet(f"{folder}/admins.parquet"))
    owners = {}
    for a in admins:
        cid = a["company_id"]
        if cid is None or cid <= 0:
            continue
        rank = (not (a["role"] == "admin" and bool(a["is_active"])), a["id"])
        if cid not in owners or rank < owners[cid][0]:
            owners[cid] = (rank, a["id"])
    got = {r["id"]: r["admin_id"] for r in rows(forms.upsert_company(spark, folder))}
    assert got == {cid: o[1] for cid, o in owners.items()}
    staff = {r["id"]: r["company_id"] for r in rows(forms.staff_company(spark, folder))}
    assert all(staff[a["id"]] == (a["company_id"] if a["company_id"] in owners else 0) for a in admins)
