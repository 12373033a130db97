import csv
import glob
import os
import tempfile

from pyspark.sql import functions as F

from tillhouse.plans import alerts, backlog, forms, reports

from tests.conftest import assert_matches_sql, duck_for, rows


def test_receipts_match_sql(spark, folder, duck, odd_folder):
    assert_matches_sql(reports.receipts(spark, folder), duck, reports.RECEIPTS_SQL)
    assert_matches_sql(reports.receipts(spark, odd_folder), duck_for(odd_folder), reports.RECEIPTS_SQL)


def test_format_report_matches_sql_and_writes_one_csv(spark, folder, duck):
    assert_matches_sql(reports.format_report(spark, folder), duck, reports.FORMAT_REPORT_SQL, ordered=True)
    out = tempfile.mkdtemp(prefix="report-")
    df = reports.format_report(spark, folder, out=out)
    files = glob.glob(os.path.join(out, "profit_report.csv", "part-*.csv"))
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as fh:
        got = list(csv.DictReader(fh))
    assert len(got) == df.count()
    assert [r["day"] for r in got] == sorted(r["day"] for r in got)
    assert got[0]["day_label"][3] == "-" and got[0]["total_sales"].lstrip("-").startswith("₦")


def test_naira_examples(spark):
    from pyspark.sql import functions as F
    from tillhouse.functions.text import naira
    df = spark.createDataFrame([(-1234.5,), (0.0,), (1234567.891,)], "x double").select(
        naira(F.col("x").cast("decimal(20,2)")).alias("t"))
    assert [r["t"] for r in rows(df)] == ["-₦1,234.50", "₦0.00", "₦1,234,567.89"]


def test_alert_rows_and_feeds(spark, folder):
    ev = alerts.notification_events(spark, folder)
    kinds = {r["type"] for r in rows(ev.select("type").distinct())}
    assert {"purchase", "expenses", "promo", "promo_due"} <= kinds
    assert kinds & {"low_stock", "stuck_increase"}
    assert ev.select("id").distinct().count() == ev.count()
    feed = rows(alerts.notification_feed(spark, folder, role="cashier"))
    assert 0 < len(feed) <= 20 and all(r["type"] in ("promo", "low_stock") for r in feed)
    assert [r["created_at"] for r in feed] == sorted((r["created_at"] for r in feed), reverse=True)
    act = rows(alerts.activity_feed(spark, folder))
    assert len(act) == 50
    trail = alerts.audit_trail(spark, folder)
    t = alerts.ShopTables(spark, folder)
    logged = {r.source_id for r in trail.filter("source = 'form_posts'").collect()}
    # Every form's own job has the last word on its posts.
    for job, form, done in ((forms.admit_new_categories, "category", "added"), (forms.admit_new_products, "product", "added"),
                            (forms.admit_new_staff, "staff", "added"), (forms.admit_new_suppliers, "supplier", "added"),
                            (forms.post_deliveries, "purchase", "accepted"), (backlog.apply_staff_updates, "staff_update", "updated")):
        applied = {r.post_id for r in job(spark, folder).filter(F.col("verdict") == done).collect()}
        posts = {r.post_id for r in t.form_posts.filter(F.col("form") == form).select("post_id").collect()}
        assert logged & posts == applied != posts, form
    updated = backlog.apply_staff_updates(spark, folder).filter("verdict = 'updated'").count()
    assert ev.filter("type = 'account_update'").count() == updated
    assert trail.filter("source = 'checkouts'").count() == t.checkouts.filter("status = 'completed'").count()


def test_dashboard_sections(spark, small_folder):
    got = rows(alerts.dashboard_page(spark, small_folder))
    sections = {r["section"] for r in got}
    assert sections == {"daily_series", "period_kpis", "entity_counts", "stock_alert_counts",
                        "top_products", "notifications", "activity", "cart_badge"}


def test_dashboard_sections_match_their_reports(spark, small_folder):
    import json
    from tillhouse.plans import catalog
    got = rows(alerts.dashboard_page(spark, small_folder))
    series = [json.loads(r["value"]) for r in sorted(got, key=lambda r: r["item_no"]) if r["section"] == "daily_series"]
    want = rows(reports.cumulative_net_profit(spark, small_folder))
    assert [s["day"] for s in series] == [w["day"].isoformat() for w in want]
    assert series[-1]["cumulative_net_profit"] == float(want[-1]["cumulative_net_profit"])
    top = [json.loads(r["value"])["id"] for r in sorted(got, key=lambda r: r["item_no"]) if r["section"] == "top_products"]
    assert top == [r["id"] for r in rows(catalog.top_products(spark, small_folder))]
    feed = [json.loads(r["value"])["created_at"] for r in sorted(got, key=lambda r: r["item_no"])
            if r["section"] == "activity"]
    assert feed == sorted(feed, reverse=True)
    kpis = [r for r in got if r["section"] == "period_kpis"]
    assert len(kpis) == 3
