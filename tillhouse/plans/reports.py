"""Profit report jobs over a folder of shop tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import exports, listings, profit
from tillhouse.plans import DEFAULT_AS_OF
from tillhouse.sources import ShopTables, write_table

# Counted lines: completed checkouts with a time, lines of catalogue products.
_COUNTED = """
counted AS (
  SELECT l.sale_id, c.created_at, CAST(c.created_at AS DATE) AS day,
         l.quantity * l.selling_price AS sales, l.quantity * l.cost_price AS cost
  FROM checkout_lines l JOIN checkouts c ON l.sale_id = c.id
  WHERE c.status = 'completed' AND c.created_at IS NOT NULL
    AND l.product_id IN (SELECT id FROM products)
)"""

DAILY_GROSS_PROFIT_SQL = f"""
WITH {_COUNTED}
SELECT day, CAST(SUM(sales) AS DECIMAL(20,2)) AS total_sales,
       CAST(SUM(cost) AS DECIMAL(20,2)) AS cogs,
       CAST(SUM(sales) - SUM(cost) AS DECIMAL(20,2)) AS gross_profit
FROM counted GROUP BY day
"""

DAILY_NET_PROFIT_SQL = f"""
WITH {_COUNTED},
gross AS (SELECT day, SUM(sales) AS s, SUM(cost) AS c FROM counted GROUP BY day),
spent AS (SELECT CAST(created_at AS DATE) AS day, SUM(amount) AS e
          FROM expenses WHERE created_at IS NOT NULL GROUP BY 1)
SELECT g.day, CAST(s AS DECIMAL(20,2)) AS total_sales, CAST(c AS DECIMAL(20,2)) AS cogs,
       CAST(s - c AS DECIMAL(20,2)) AS gross_profit,
       CAST(COALESCE(e, 0) AS DECIMAL(20,2)) AS total_expenses,
       CAST(s - c - COALESCE(e, 0) AS DECIMAL(20,2)) AS net_profit,
       (s - c - COALESCE(e, 0)) < 0 AS is_loss
FROM gross g LEFT JOIN spent x ON g.day = x.day
"""

CUMULATIVE_NET_PROFIT_SQL = f"""
WITH daily AS ({DAILY_NET_PROFIT_SQL})
SELECT *, CAST(SUM(net_profit) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS DECIMAL(20,2)) AS cumulative_net_profit
FROM daily ORDER BY day
"""

DAILY_EXPENSES_SQL = """
SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS expense_count,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_expenses
FROM expenses WHERE created_at IS NOT NULL GROUP BY 1
"""

PERIOD_KPIS_SQL = """
WITH p(period, ord, lo, hi) AS (VALUES
  ('day', 0, TIMESTAMP '{day_lo}', TIMESTAMP '{day_hi}'),
  ('month', 1, TIMESTAMP '{month_lo}', TIMESTAMP '{month_hi}'),
  ('year', 2, TIMESTAMP '{year_lo}', TIMESTAMP '{year_hi}')),
sale AS (
  SELECT c.id, c.created_at, SUM(l.quantity * l.selling_price) AS s, SUM(l.quantity * l.cost_price) AS k
  FROM checkout_lines l JOIN checkouts c ON l.sale_id = c.id
  WHERE c.status = 'completed' AND l.product_id IN (SELECT id FROM products)
  GROUP BY c.id, c.created_at),
agg AS (
  SELECT p.period, p.ord,
         (SELECT COUNT(*) FROM sale WHERE created_at >= p.lo AND created_at < p.hi) AS sale_count,
         (SELECT COALESCE(SUM(s), 0) FROM sale WHERE created_at >= p.lo AND created_at < p.hi) AS s,
         (SELECT COALESCE(SUM(k), 0) FROM sale WHERE created_at >= p.lo AND created_at < p.hi) AS k,
         (SELECT COALESCE(SUM(amount), 0) FROM expenses
           WHERE created_at >= p.lo AND created_at < p.hi) AS e
  FROM p)
SELECT period, sale_count, CAST(s AS DECIMAL(20,2)) AS total_sales, CAST(k AS DECIMAL(20,2)) AS cogs,
       CAST(s - k AS DECIMAL(20,2)) AS gross_profit, CAST(e AS DECIMAL(20,2)) AS total_expenses,
       CAST(s - k - e AS DECIMAL(20,2)) AS net_profit
FROM agg ORDER BY ord
"""

SALE_PROFIT_SQL = """
WITH sale AS (
  SELECT c.id AS sale_id, CAST(c.created_at AS DATE) AS day,
         SUM(l.quantity * l.selling_price) AS s, SUM(l.quantity * l.cost_price) AS k
  FROM checkout_lines l JOIN checkouts c ON l.sale_id = c.id
  WHERE c.status = 'completed' AND c.created_at >= TIMESTAMP '{lo}' AND c.created_at < TIMESTAMP '{hi}'
    AND l.product_id IN (SELECT id FROM products)
  GROUP BY 1, 2)
SELECT sale_id, day, CAST(s AS DECIMAL(20,2)) AS total_sales, CAST(k AS DECIMAL(20,2)) AS cogs,
       CAST(s - k AS DECIMAL(20,2)) AS gross_profit FROM sale
"""

MONTH_PROFIT_SERIES_SQL = """
WITH daily AS ({daily})
SELECT day, gross_profit, net_profit FROM daily
WHERE day >= DATE '{lo}' AND day < DATE '{hi}'
"""


def _sql_moments(as_of: datetime) -> dict[str, str]:
    from tillhouse.functions.periods import period_range
    out = {}
    for p in ("day", "month", "year"):
        lo, hi = period_range(as_of, p)
        out[f"{p}_lo"], out[f"{p}_hi"] = lo.isoformat(sep=" "), hi.isoformat(sep=" ")
    return out


def period_kpis_sql(as_of: datetime = DEFAULT_AS_OF) -> str:
    return PERIOD_KPIS_SQL.format(**_sql_moments(as_of))


def sale_profit_sql(period: str = "month", as_of: datetime = DEFAULT_AS_OF) -> str:
    m = _sql_moments(as_of)
    return SALE_PROFIT_SQL.format(lo=m[f"{period}_lo"], hi=m[f"{period}_hi"])


def month_profit_series_sql(as_of: datetime = DEFAULT_AS_OF) -> str:
    m = _sql_moments(as_of)
    return MONTH_PROFIT_SERIES_SQL.format(daily=DAILY_NET_PROFIT_SQL,
                                          lo=m["month_lo"][:10], hi=m["month_hi"][:10])


def daily_gross_profit(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return profit.daily_gross_profit(t.checkouts, t.checkout_lines, t.products)


def daily_expenses(spark: SparkSession, folder: str, period: str = "all",
                   as_of: datetime | str | None = None) -> DataFrame:
    t = ShopTables(spark, folder)
    return profit.daily_expenses(t.expenses, period, as_of or DEFAULT_AS_OF)


def daily_net_profit(spark: SparkSession, folder: str,
                     include_expense_only_days: bool = False) -> DataFrame:
    t = ShopTables(spark, folder)
    gross = profit.daily_gross_profit(t.checkouts, t.checkout_lines, t.products)
    return profit.daily_net_profit(gross, t.expenses, include_expense_only_days)


def cumulative_net_profit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The flagship dashboard series; with ``out`` it is also written, keyed by day."""
    daily = daily_net_profit(spark, folder)
    series = profit.cumulative_net_profit(daily).orderBy("day")
    if out:
        write_table(series, out, "cumulative_net_profit")
        return spark.read.parquet(f"{out}/cumulative_net_profit.parquet")
    return series


def period_kpis(spark: SparkSession, folder: str,
                as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, folder)
    return profit.period_kpis(t.checkouts, t.checkout_lines, t.products, t.expenses, as_of)


def sale_profit(spark: SparkSession, folder: str, period: str = "month",
                as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, folder)
    return profit.sale_profit(t.checkouts, t.checkout_lines, t.products, period, as_of)


def month_profit_series(spark: SparkSession, folder: str,
                        as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, folder)
    return profit.month_profit_series(t.checkouts, t.checkout_lines, t.products, t.expenses,
                                      as_of).orderBy("day")


RECEIPTS_SQL = """
SELECT c.id AS sale_id, c.total_amount, c.payment_method, c.created_at,
       list({'name': p.name, 'quantity': l.quantity, 'selling_price': l.selling_price,
             'line_total': CAST(l.quantity * l.selling_price AS DECIMAL(20,2))} ORDER BY l.id) AS lines
FROM checkout_lines l JOIN products p ON l.product_id = p.id JOIN checkouts c ON l.sale_id = c.id
GROUP BY c.id, c.total_amount, c.payment_method, c.created_at
"""


def _naira_sql(c: str) -> str:
    return (f"CASE WHEN {c} < 0 THEN '-' ELSE '' END || '₦' "
            f"|| format('{{:,.2f}}', CAST(abs({c}) AS DOUBLE))")


FORMAT_REPORT_SQL = f"""
WITH s AS ({CUMULATIVE_NET_PROFIT_SQL.replace('ORDER BY day', '')})
SELECT day, strftime(day, '%b-%d-%Y') AS day_label, {_naira_sql('total_sales')} AS total_sales,
       {_naira_sql('cogs')} AS cogs, {_naira_sql('gross_profit')} AS gross_profit,
       {_naira_sql('total_expenses')} AS total_expenses, {_naira_sql('net_profit')} AS net_profit,
       {_naira_sql('cumulative_net_profit')} AS cumulative_net_profit
FROM s ORDER BY day
"""

MONEY_COLUMNS = ["total_sales", "cogs", "gross_profit", "total_expenses", "net_profit",
                 "cumulative_net_profit"]


def receipts(spark: SparkSession, folder: str) -> DataFrame:
    t = ShopTables(spark, folder)
    return listings.receipts(t.checkouts, t.checkout_lines, t.products)


def format_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The daily profit series as text; with ``out`` also written as one CSV, oldest day first."""
    series = profit.cumulative_net_profit(daily_net_profit(spark, folder))
    report = exports.format_report(series, MONEY_COLUMNS).drop("is_loss")
    if out:
        exports.write_csv(report, f"{out}/profit_report.csv", ["day"])
    return report.orderBy("day")
