from datetime import date, datetime
from decimal import Decimal

from tillhouse.operators import profit
from tillhouse.plans import DEFAULT_AS_OF, reports

from tests.conftest import assert_matches_sql, rows

D = Decimal


def test_cumulative_matches_sql(spark, folder, duck):
    df = reports.cumulative_net_profit(spark, folder)
    assert_matches_sql(df, duck, reports.CUMULATIVE_NET_PROFIT_SQL, ordered=True)


def test_cumulative_law_last_equals_sum(spark, folder):
    df = reports.cumulative_net_profit(spark, folder)
    r = rows(df)
    assert r[-1]["cumulative_net_profit"] == sum(x["net_profit"] for x in r)


def test_daily_gross_and_expenses_match_sql(spark, folder, duck):
    assert_matches_sql(reports.daily_gross_profit(spark, folder), duck,
                       reports.DAILY_GROSS_PROFIT_SQL)
    assert_matches_sql(reports.daily_expenses(spark, folder), duck, reports.DAILY_EXPENSES_SQL)


def test_period_kpis_and_sale_profit_match_sql(spark, folder, duck):
    assert_matches_sql(reports.period_kpis(spark, folder), duck, reports.period_kpis_sql(),
                       ordered=True)
    for period in ("day", "month", "year"):
        assert_matches_sql(reports.sale_profit(spark, folder, period), duck,
                           reports.sale_profit_sql(period))
    assert_matches_sql(reports.month_profit_series(spark, folder), duck,
                       reports.month_profit_series_sql(), ordered=True)


def _shop(spark):
    products = spark.createDataFrame(
        [(1, 1, "cola", 12, D("60"), D("84"), D("5"), D("8"), 30, 5, False, "active"),
         (2, 2, "chips", 10, D("30"), D("25"), D("3"), D("2.50"), 5, 5, False, "active"),
         (3, None, "soap", 6, D("12"), D("21"), D("2"), D("4"), 0, 5, True, "inactive")],
        "id bigint, category_id bigint, name string, unit_per_carton int, "
        "carton_cost_price decimal(10,2), carton_selling_price decimal(10,2), "
        "unit_cost_price decimal(10,2), unit_selling_price decimal(10,2), quantity int, "
        "threshold int, low_stock boolean, status string")
    checkouts = spark.createDataFrame(
        [(1, datetime(2025, 2, 28, 10), "completed"), (2, datetime(2025, 3, 2, 9), "completed"),
         (3, datetime(2025, 3, 2, 11), "pending"), (4, datetime(2024, 12, 31, 23, 59, 59), "completed"),
         (5, None, "completed"), (6, datetime(2025, 3, 2, 10), "completed")],
        "id bigint, created_at timestamp_ntz, status string")
    lines = spark.createDataFrame(
        [(1, 1, 1, 1, D("60"), "carton", D("84")), (2, 1, 1, 2, D("5"), "unit", D("8")),
         (3, 2, 2, 4, D("3"), "unit", D("2.50")), (4, 2, 3, 2, D("2"), "unit", D("4")),
         (5, 3, 1, 1, D("5"), "unit", D("8")), (6, 4, 1, 1, D("5"), "unit", D("8")),
         (7, 5, 1, 1, D("5"), "unit", D("8")), (8, 6, 99, 1, D("5"), "unit", D("8")),
         (9, 2, None, 1, D("5"), "unit", D("8"))],
        "id bigint, sale_id bigint, product_id bigint, quantity int, cost_price decimal(10,2), "
        "apply_to string, selling_price decimal(10,2)")
    expenses = spark.createDataFrame(
        [(1, D("10"), "active", datetime(2025, 2, 28, 8)), (2, D("7"), "active", datetime(2025, 3, 1, 8)),
         (3, D("5"), "in_active", datetime(2025, 3, 2, 8)), (4, D("1"), "active", None)],
        "id bigint, amount decimal(10,2), status string, created_at timestamp_ntz")
    return products, checkouts, lines, expenses


def test_golden_shop_series(spark):
    products, checkouts, lines, expenses = _shop(spark)
    gross = profit.daily_gross_profit(checkouts, lines, products)
    series = rows(profit.cumulative_net_profit(profit.daily_net_profit(gross, expenses)).orderBy("day"))
    got = [(r["day"], r["total_sales"], r["cogs"], r["total_expenses"], r["net_profit"],
            r["cumulative_net_profit"], r["is_loss"]) for r in series]
    assert got == [
        (date(2024, 12, 31), D("8.00"), D("5.00"), D("0.00"), D("3.00"), D("3.00"), False),
        (date(2025, 2, 28), D("100.00"), D("70.00"), D("10.00"), D("20.00"), D("23.00"), False),
        (date(2025, 3, 2), D("18.00"), D("16.00"), D("5.00"), D("-3.00"), D("20.00"), True)]
    full = rows(profit.daily_net_profit(gross, expenses, include_expense_only_days=True))
    assert {r["day"] for r in full} == {date(2024, 12, 31), date(2025, 2, 28), date(2025, 3, 1),
                                        date(2025, 3, 2)}


def test_golden_shop_period_kpis(spark):
    products, checkouts, lines, expenses = _shop(spark)
    got = rows(profit.period_kpis(checkouts, lines, products, expenses, "2025-03-02 12:00:00"))
    assert [(r["period"], r["sale_count"], r["total_sales"], r["total_expenses"], r["net_profit"])
            for r in got] == [("day", 1, D("18.00"), D("5.00"), D("-3.00")),
                              ("month", 1, D("18.00"), D("12.00"), D("-10.00")),
                              ("year", 2, D("118.00"), D("22.00"), D("10.00"))]
    empty = rows(profit.period_kpis(checkouts, lines, products, expenses, "2030-01-01"))
    assert [r["sale_count"] for r in empty] == [0, 0, 0]
    assert all(r["net_profit"] == D("0.00") for r in empty)


def test_period_filter_reaches_scan(spark, folder):
    plan = reports.sale_profit(spark, folder, "day", DEFAULT_AS_OF)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(created_" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
