"""The write steps of the jobs: new table states land in the out folder, whole and consistent."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tillhouse.plans import forms, reports, stock, till
from tillhouse.sources import SHOP_TABLES, ShopTables


def _out():
    return tempfile.mkdtemp(prefix="out-")


def _read(spark, out, name):
    return spark.read.parquet(os.path.join(out, f"{name}.parquet"))


def test_post_checkouts_writes_sales_stock_and_quarantine(spark, small_folder):
    t = ShopTables(spark, small_folder)
    out = _out()
    posted = till.post_checkouts(spark, small_folder, out=out)
    accepted = posted.filter("verdict = 'accepted'").count()
    assert _read(spark, out, "checkouts").count() == t.checkouts.count() + accepted
    sold = till.post_sales(spark, small_folder)
    assert _read(spark, out, "checkout_lines").count() == t.checkout_lines.count() + sold.count()
    assert _read(spark, out, "refused_checkouts").count() == posted.count() - accepted
    before = t.products.agg(F.sum("quantity")).first()[0]
    after = _read(spark, out, "products").agg(F.sum("quantity")).first()[0]
    assert after < before
    # a re-run writes the same rows again rather than posting twice
    again = _out()
    till.post_checkouts(spark, small_folder, out=again)
    assert _read(spark, again, "checkouts").count() == _read(spark, out, "checkouts").count()
    # a run over the written tables finds nothing left to post
    for name in SHOP_TABLES:
        if not os.path.exists(os.path.join(out, f"{name}.parquet")):
            shutil.copy(os.path.join(small_folder, f"{name}.parquet"), out)
    assert accepted > 0 and till.post_checkouts(spark, out, out=_out()).count() == 0


def test_form_jobs_write_new_states(spark, small_folder):
    t = ShopTables(spark, small_folder)
    out = _out()
    added = forms.admit_new_products(spark, small_folder, out=out).filter("verdict = 'added'").count()
    assert _read(spark, out, "products").count() == t.products.count() + added
    out = _out()
    rows = forms.record_expenses(spark, small_folder, out=out).count()
    assert _read(spark, out, "expenses").count() == t.expenses.count() + rows
    out = _out()
    staff = forms.admit_new_staff(spark, small_folder, out=out).filter("verdict = 'added'").count()
    assert _read(spark, out, "admins").count() == t.admins.count() + staff
    out = _out()
    verdicts = forms.remove_staff(spark, small_folder, out=out)
    removed = verdicts.filter("verdict = 'removed'").agg(F.coalesce(F.sum("removed_checkouts"), F.lit(0))).first()[0]
    assert _read(spark, out, "checkouts").count() == t.checkouts.count() - removed
    out = _out()
    deleted = forms.delete_categories(spark, small_folder, out=out).filter("verdict = 'deleted'").count()
    assert _read(spark, out, "categories").count() == t.categories.count() - deleted
    out = _out()
    forms.soft_delete_expenses(spark, small_folder, out=out)
    assert _read(spark, out, "expenses").count() == t.expenses.count()
    out = _out()
    forms.apply_product_edits(spark, small_folder, out=out)
    assert _read(spark, out, "products").columns == t.products.columns
    out = _out()
    judged = forms.quarantine_form_posts(spark, small_folder, out=out)
    clean = spark.read.parquet(os.path.join(out, "clean_form_posts.parquet")).count()
    assert clean + _read(spark, out, "quarantined_form_posts").count() == t.form_posts.count()
    assert judged.count() == t.form_posts.count()
    out = _out()
    forms.upsert_company(spark, small_folder, out=out)
    assert _read(spark, out, "company").count() > 0


def test_stock_jobs_write_new_states(spark, small_folder):
    t = ShopTables(spark, small_folder)
    out = _out()
    posted = forms.post_deliveries(spark, small_folder, out=out)
    accepted = posted.filter("verdict = 'accepted'").count()
    assert _read(spark, out, "purchases").count() == t.purchases.count() + accepted
    assert _read(spark, out, "expenses").count() == t.expenses.count() + accepted
    assert _read(spark, out, "notifications").count() >= 0
    out = _out()
    rev = stock.reverse_purchases(spark, small_folder, out=out)
    assert _read(spark, out, "purchases").count() == t.purchases.count() + rev.filter("accepted").count()
    out = _out()
    found = stock.stock_transitions(spark, small_folder, out=out)
    assert _read(spark, out, "notifications").count() == found.count()
    out = _out()
    packed = till.pack_held_carts(spark, small_folder, out=out)
    assert _read(spark, out, "hold_carts").count() == t.hold_carts.count() + packed.count()
    out = _out()
    series = reports.cumulative_net_profit(spark, small_folder, out=out)
    assert series.count() == reports.cumulative_net_profit(spark, small_folder).count()


def test_alert_writes_are_replaced_on_rerun(spark, small_folder):
    out = _out()
    first = stock.stock_transitions(spark, small_folder, out=out).count()
    stock.stock_transitions(spark, small_folder, out=out)
    stock.expire_promos(spark, small_folder, out=out)
    stock.expire_promos(spark, small_folder, out=out)
    alerts = _read(spark, out, "notifications")
    assert alerts.filter(F.col("batch").startswith("stock_sweep")).count() == first
    expired = stock.expire_promos(spark, small_folder).count()
    assert alerts.filter(F.col("batch").startswith("promo_expiry")).count() == expired
