"""Facts stored by month: the same reports, from fewer partitions."""

import glob
import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillhouse.operators import profit
from tillhouse.plans import monthly, reports
from tillhouse.sources import ShopTables
from tillhouse.sources.monthly import MonthlySales

from tests.conftest import assert_matches_sql, duck_for, rows


@pytest.fixture(scope="module")
def store(spark, folder, tmp_path_factory):
    """The shop's facts in two loads; some lines and expenses come with the other load than their sale."""
    t, sales = ShopTables(spark, folder), MonthlySales(spark, str(tmp_path_factory.mktemp("store")))
    for batch, part in (("a", 0), ("b", 1)):
        mine = F.pmod("id", F.lit(2)) == part
        late = F.pmod(F.col("sale_id") + F.when(F.col("id") % 50 == 0, 1).otherwise(0), F.lit(2)) == part
        sales.load(batch, t.checkouts.where(mine), t.checkout_lines.where(late), t.expenses.where(mine))
    return sales.folder


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {m[1]: m[2] for m in re.finditer(r"(checkouts|checkout_lines)\.parquet\].*?PartitionFilters: \[(.*?)\], Pushed", plan)}


def test_reports_from_the_store_match_sql(spark, folder, duck, store):
    for period in ("day", "month", "year"):
        assert_matches_sql(monthly.stored_sale_profit(spark, folder, store, period), duck, reports.sale_profit_sql(period))
    assert_matches_sql(monthly.stored_month_series(spark, folder, store), duck, reports.month_profit_series_sql(), ordered=True)
    assert_matches_sql(monthly.stored_period_kpis(spark, folder, store), duck, reports.period_kpis_sql(), ordered=True)
    assert_matches_sql(monthly.stored_daily_totals(spark, folder, store), duck, monthly.DAILY_TOTALS_SQL)


def test_odd_rows(spark, odd_folder):
    duck = duck_for(odd_folder)
    assert_matches_sql(monthly.stored_sale_profit(spark, odd_folder), duck, reports.sale_profit_sql())
    assert_matches_sql(monthly.stored_month_series(spark, odd_folder), duck, reports.month_profit_series_sql())


def test_scans_are_pruned_by_month(spark, folder, store):
    scans = _scans(monthly.stored_sale_profit(spark, folder, store, "day"))
    assert "202506" in scans["checkouts"] and "202506" in scans["checkout_lines"]
    scans = _scans(monthly.stored_month_series(spark, folder, store))
    assert "202506" in scans["checkouts"] and "202506" in scans["checkout_lines"]


def test_months_of_chosen_sales_prune_their_lines(spark, folder, store):
    t = ShopTables(spark, folder)
    cashier = t.checkouts.where("user_id IS NOT NULL").groupBy("user_id").count().orderBy("count", "user_id").first().user_id
    mine = monthly.cashier_sale_profit(spark, folder, cashier, store)
    assert "dynamicpruning" in _scans(mine)["checkout_lines"]
    whole = profit.profit_of_sales(profit.counted_sales(t.checkouts.where(F.col("user_id") == cashier), t.checkout_lines, t.products))
    assert sorted(rows(mine), key=str) == sorted(rows(whole), key=str) != []


def test_only_changed_months_are_totalled_again(spark, folder, tmp_path):
    t, sales = ShopTables(spark, folder), MonthlySales(spark, str(tmp_path))
    june = F.col("created_at").between(datetime(2025, 6, 1), datetime(2025, 6, 30))
    late = t.checkouts.where(june & (F.col("id") % 2 == 0))
    late_lines = t.checkout_lines.join(late.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
    sales.load("1", t.checkouts.join(late, "id", "left_anti"), t.checkout_lines.join(late_lines, "id", "left_anti"), t.expenses)
    assert len(monthly.refresh_daily_totals(sales, t.products)) > 20
    assert monthly.refresh_daily_totals(sales, t.products) == []

    def files():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_path}/daily_totals.parquet/*/*.parquet")}

    before = files()
    sales.load("2", late, late_lines, t.expenses.limit(0))
    assert monthly.refresh_daily_totals(sales, t.products) == [202506]
    assert {f.split("/")[-2] for f, _ in files().items() ^ before.items()} == {"month=202506"}
    whole = profit.period_kpis(t.checkouts, t.checkout_lines, t.products, t.expenses, "2025-06-15")
    assert rows(monthly.stored_period_kpis(spark, folder, str(tmp_path), "2025-06-15")) == rows(whole)


def test_a_removed_product_changes_its_months(spark, folder, tmp_path):
    t, sales = ShopTables(spark, folder), MonthlySales(spark, str(tmp_path))
    sales.load("1", t.checkouts, t.checkout_lines, t.expenses)
    monthly.refresh_daily_totals(sales, t.products)
    rare = t.checkout_lines.where("product_id IS NOT NULL").groupBy("product_id").count().join(
        t.products.select(F.col("id").alias("product_id")), "product_id").orderBy("count", "product_id").first().product_id
    left = t.products.where(F.col("id") != rare)
    assert 0 < len(monthly.refresh_daily_totals(sales, left)) < 24
    stored = spark.read.parquet(f"{tmp_path}/daily_totals.parquet").where("day IS NOT NULL").drop("month")
    whole = profit.daily_totals(t.checkouts, t.checkout_lines, left, t.expenses)
    assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
