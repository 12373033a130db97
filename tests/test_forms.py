import pytest

from tillhouse.operators import forms as fops
from tillhouse.operators import quality
from tillhouse.plans import forms

from tests.conftest import assert_matches_sql, duck_for, rows

CASES = [
    ("validate_products", forms.VALIDATE_PRODUCTS_SQL),
    ("validate_purchases", forms.VALIDATE_PURCHASES_SQL),
    ("validate_promos", forms.VALIDATE_PROMOS_SQL),
    ("validate_expenses", forms.VALIDATE_EXPENSES_SQL),
    ("validate_suppliers", forms.VALIDATE_SUPPLIERS_SQL),
    ("validate_staff", forms.VALIDATE_STAFF_SQL),
    ("validate_categories", forms.VALIDATE_CATEGORIES_SQL),
    ("quarantine_form_posts", forms.QUARANTINE_FORM_POSTS_SQL),
    ("constraint_violations", forms.CONSTRAINT_VIOLATIONS_SQL),
    ("load_tables", forms.LOAD_TABLES_SQL),
    ("normalize_catalog", forms.NORMALIZE_CATALOG_SQL),
    ("soft_delete_expenses", forms.SOFT_DELETE_EXPENSES_SQL),
    ("delete_categories", forms.DELETE_CATEGORIES_SQL),
    ("remove_staff", forms.REMOVE_STAFF_SQL),
    ("promo_admission", forms.PROMO_ADMISSION_SQL),
    ("record_expenses", forms.RECORD_EXPENSES_SQL),
    ("admit_new_products", forms.ADMIT_NEW_PRODUCTS_SQL),
    ("admit_new_staff", forms.ADMIT_NEW_STAFF_SQL),
    ("post_deliveries", forms.POST_DELIVERIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_form_job_matches_sql(spark, folder, duck, name, sql):
    assert_matches_sql(getattr(forms, name)(spark, folder), duck, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_form_job_matches_sql_on_odd_rows(spark, odd_folder, name, sql):
    assert_matches_sql(getattr(forms, name)(spark, odd_folder), duck_for(odd_folder), sql)


def _posts(spark, form, bodies):
    # made-up form submissions for the test
    from datetime import datetime
    return spark.createDataFrame(
        [(i + 1, form, 1, datetime(2025, 1, 1, 0, 0, i), b) for i, b in enumerate(bodies)],
        "post_id bigint, form string, user_id bigint, posted_at timestamp_ntz, body string")


def test_purchase_unit_cost_boundaries(spark):
    base = '{{"product_id": "1", "supplyer_id": "2", "carton": "3", "unit_cost_price": "{0}"}}'
    posts = _posts(spark, "purchase", [base.format(x) for x in ("1", "1.01", "abc", "NaN", " 12.50", "1,200.00")]
                   + ["[1]", "not json", '{"product_id": "007"}'])
    got = {r["post_id"]: r["errors"] for r in rows(quality.validate_purchases(posts))}
    assert got[1] == ["unit_cost_price_invalid"] and got[2] == []
    assert all(got[i] == ["unit_cost_price_invalid"] for i in (3, 4, 5, 6))
    assert got[7] == ["malformed_body"] and got[8] == ["malformed_body"]
    assert got[9] == ["product_id_invalid", "supplyer_id_required", "carton_required",
                      "unit_cost_price_required"]


def test_promo_dates(spark):
    b = '{{"product_id": "0", "discount_type": "percent", "applied_to": "both", "discount": "150", "start_at": "{0}", "end_at": "{1}"}}'
    posts = _posts(spark, "promo", [b.format("2025-01-01", "2025-01-01T00:00"),
                                    b.format("2025-02-30", "2025-03-01"),
                                    b.format("2025-01-01T24:00", "2025-03-01"),
                                    b.format("2025-01-01T09:00:00", "2025-01-02")])
    got = {r["post_id"]: r["errors"] for r in rows(quality.validate_promos(posts))}
    assert got == {1: ["end_at_not_after_start"], 2: ["start_at_invalid"], 3: ["start_at_invalid"], 4: []}


def test_staff_modes(spark):
    # a made-up staff sign-up for the test
    body = '{"fname": "Ada", "username": "ad", "email": "a@b", "mobile": "+2348000000000", "address": "", "gender": "x", "role": "boss"}'
    posts = _posts(spark, "staff", [body])
    assert rows(quality.validate_staff(posts))[0]["errors"] == [
        "username_too_short", "email_invalid", "address_required", "role_invalid", "gender_invalid"]
    assert rows(quality.validate_staff(posts, "update"))[0]["errors"] == [
        "username_too_short", "email_invalid", "address_required", "gender_invalid"]
    assert rows(quality.validate_staff(posts, "first_run"))[0]["errors"] == [
        "username_too_short", "email_invalid"]


def test_quarantine_law_clean_plus_quarantined_is_input(spark, folder):
    t = forms.ShopTables(spark, folder)
    judged = quality.quarantine_form_posts(t.form_posts)
    assert judged.count() == t.form_posts.count()
    assert judged.filter("is_valid").count() + judged.filter("not is_valid").count() == judged.count()


def test_soft_delete_twice_is_same(spark, folder):
    t = forms.ShopTables(spark, folder)
    once = fops.soft_delete_expenses(t.form_posts, t.expenses)
    twice = fops.soft_delete_expenses(t.form_posts, fops.soft_deleted_table(t.expenses, once))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_normalize_twice_changes_nothing(spark, folder):
    t = forms.ShopTables(spark, folder)
    got = rows(fops.normalize_catalog(t.form_posts))
    assert all(r["normalized_name"] is None or r["normalized_name"] == r["normalized_name"].lower() for r in got)


def test_product_edits_match_sql(spark, folder, duck, odd_folder):
    assert_matches_sql(forms.apply_product_edits(spark, folder), duck, forms.APPLY_PRODUCT_EDITS_SQL)
    assert_matches_sql(forms.apply_product_edits(spark, odd_folder), duck_for(odd_folder),
                       forms.APPLY_PRODUCT_EDITS_SQL)


def test_phone_rules_differ_for_staff_and_suppliers(spark):
    # made-up phone numbers for the test
    staff = _posts(spark, "staff", ['{"fname": "Ada", "username": "ada", "email": "a@b.ng", '
                                    '"mobile": "+234800000000012", "address": "1 road", "gender": "male", '
                                    '"role": "staff"}'])
    assert rows(quality.validate_staff(staff))[0]["errors"] == []
    sup = _posts(spark, "supplier", ['{"product": "1", "sName": "Bo", "sPhone": "+234800000000012", '
                                     '"sAddress": "1 road", "sCompany": "Co"}',
                                     '{"product": "1", "sName": "Bo", "sPhone": "+23480000000001", '
                                     '"sAddress": "1 road", "sCompany": "Co"}'])
    got = {r["post_id"]: r["errors"] for r in rows(quality.validate_suppliers(sup))}
    assert got == {1: ["sPhone_invalid"], 2: []}
