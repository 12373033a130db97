"""Profit reports: daily gross and net profit, the cumulative series, period counters.

Shared measures, all exact decimal:

* ``total_sales`` = Σ quantity × selling_price over counted lines
* ``cogs`` = Σ quantity × cost_price
* ``gross_profit`` = total_sales − cogs
* ``net_profit`` = gross_profit − total_expenses

A *counted line* is a checkout line whose checkout has status exactly
``completed`` and whose product still exists in the catalogue.  Its day is the
calendar date of the checkout.  The stored header total is never used, so a
checkout with many lines counts once.

Plan shape: lines are semi-joined to the product ids (a broadcast when the
catalogue is small, a skew-split shuffle otherwise) and summed per sale
*before* meeting the checkout headers, so the header join sees one row per
sale instead of one per line; the per-day aggregate is then tiny.  Expenses
are summed per day on their own and only the two small daily aggregates are
joined, never the raw facts.  Soft-deleted expenses still count in every total
(pass the active register to exclude them), and stock is charged twice in net
profit when deliveries are booked as expenses; both are kept on purpose.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import constant_rows
from tillhouse.functions.money import TOTAL_TYPE, line_amount, total_of
from tillhouse.functions.periods import in_period, in_range, period_range

COMPLETED = "completed"


def completed_headers(checkouts: DataFrame, start: datetime | None = None,
                      end: datetime | None = None) -> DataFrame:
    """Completed checkouts with a time, optionally within ``[start, end)``: sale_id, created_at."""
    cond = (F.col("status") == COMPLETED) & F.col("created_at").isNotNull()
    if start is not None:
        cond = cond & in_range("created_at", start, end)
    return checkouts.filter(cond).select(F.col("id").alias("sale_id"), "created_at")


def known_product_lines(checkout_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product_id is a catalogue id (NULL or removed products drop out)."""
    ids = products.select(F.col("id").alias("product_id"))
    return checkout_lines.join(ids, "product_id", "left_semi")


def sale_amounts(checkout_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale: total_sales and cogs over lines of known products (one row per sale_id)."""
    lines = known_product_lines(checkout_lines, products)
    return lines.groupBy("sale_id").agg(
        F.sum(line_amount("quantity", "selling_price")).alias("total_sales"),
        F.sum(line_amount("quantity", "cost_price")).alias("cogs"))


def counted_sales(checkouts: DataFrame, checkout_lines: DataFrame, products: DataFrame,
                  start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """One row per completed checkout with at least one counted line.

    Columns: sale_id, created_at, day, total_sales, cogs.  With a time range
    the (small) filtered headers are joined to the lines first, so only the
    range's lines are read past the join; without one the lines are summed per
    sale first.
    """
    headers = completed_headers(checkouts, start, end)
    if start is None:
        joined = sale_amounts(checkout_lines, products).join(headers, "sale_id")
    else:
        lines = known_product_lines(checkout_lines.join(headers, "sale_id"), products)
        joined = lines.groupBy("sale_id", "created_at").agg(
            F.sum(line_amount("quantity", "selling_price")).alias("total_sales"),
            F.sum(line_amount("quantity", "cost_price")).alias("cogs"))
    return joined.withColumn("day", F.to_date("created_at"))


def daily_gross_profit(checkouts: DataFrame, checkout_lines: DataFrame, products: DataFrame,
                       start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """day, total_sales, cogs, gross_profit per calendar day with counted lines."""
    sales = counted_sales(checkouts, checkout_lines, products, start, end)
    return (sales.groupBy("day")
            .agg(F.sum("total_sales").cast(TOTAL_TYPE).alias("total_sales"),
                 F.sum("cogs").cast(TOTAL_TYPE).alias("cogs"))
            .withColumn("gross_profit", (F.col("total_sales") - F.col("cogs")).cast(TOTAL_TYPE)))


def daily_expenses(expenses: DataFrame, period: str = "all",
                   as_of: datetime | str | None = None) -> DataFrame:
    """day, expense_count, total_expenses per date of created_at.

    ``period`` is ``all`` or the calendar ``day``/``month``/``year`` containing
    ``as_of``.  Every status counts; rows without a time are left out.
    """
    cond = F.col("created_at").isNotNull()
    if period != "all":
        if as_of is None:
            raise ValueError("as_of is required for a calendar period")
        cond = cond & in_period("created_at", as_of, period)
    return (expenses.filter(cond)
            .groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("expense_count"),
                 F.sum("amount").cast(TOTAL_TYPE).alias("total_expenses")))


def _expenses_in(expenses: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    cond = F.col("created_at").isNotNull()
    if start is not None:
        cond = cond & in_range("created_at", start, end)
    return (expenses.filter(cond).groupBy(F.to_date("created_at").alias("day"))
            .agg(F.sum("amount").cast(TOTAL_TYPE).alias("total_expenses")))


def daily_net_profit(gross: DataFrame, expenses: DataFrame,
                     include_expense_only_days: bool = False,
                     start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Daily gross profit less that day's expenses, with a loss flag.

    ``gross`` is the output of :func:`daily_gross_profit`; ``expenses`` is the
    raw expense table (any status counts).  Days with expenses but no counted
    line are left out unless ``include_expense_only_days``.
    """
    daily_exp = _expenses_in(expenses, start, end)
    how = "full" if include_expense_only_days else "left"
    zero = F.lit(0).cast(TOTAL_TYPE)
    joined = gross.join(daily_exp, "day", how)
    return (joined.select(
        "day",
        F.coalesce("total_sales", zero).alias("total_sales"),
        F.coalesce("cogs", zero).alias("cogs"),
        F.coalesce("gross_profit", zero).alias("gross_profit"),
        F.coalesce("total_expenses", zero).alias("total_expenses"))
        .withColumn("net_profit",
                    (F.col("gross_profit") - F.col("total_expenses")).cast(TOTAL_TYPE))
        .withColumn("is_loss", F.col("net_profit") < 0))


def cumulative_net_profit(daily: DataFrame) -> DataFrame:
    """Add ``cumulative_net_profit``: net profit summed over this and all earlier days.

    The window has no partition key on purpose: its input has one row per
    calendar day, so it is bounded by the calendar, not by the data volume.
    """
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_net_profit",
                            F.sum("net_profit").over(w).cast(TOTAL_TYPE))


def month_profit_series(checkouts: DataFrame, checkout_lines: DataFrame, products: DataFrame,
                        expenses: DataFrame, as_of: datetime | str) -> DataFrame:
    """day, gross_profit, net_profit for the sales days of the calendar month of ``as_of``.

    The month range is applied to the headers and expenses before any join.
    """
    start, end = period_range(as_of, "month")
    gross = daily_gross_profit(checkouts, checkout_lines, products, start, end)
    net = daily_net_profit(gross, expenses, start=start, end=end)
    return net.select("day", "gross_profit", "net_profit")


def sale_profit(checkouts: DataFrame, checkout_lines: DataFrame, products: DataFrame,
                period: str, as_of: datetime | str) -> DataFrame:
    """sale_id, day, total_sales, cogs, gross_profit of each completed checkout in the period."""
    start, end = period_range(as_of, period)
    return profit_of_sales(counted_sales(checkouts, checkout_lines, products, start, end))


def profit_of_sales(sales: DataFrame) -> DataFrame:
    """The rows of :func:`counted_sales` with their gross profit."""
    return sales.select(
        "sale_id", "day",
        F.col("total_sales").cast(TOTAL_TYPE).alias("total_sales"),
        F.col("cogs").cast(TOTAL_TYPE).alias("cogs"),
        (F.col("total_sales") - F.col("cogs")).cast(TOTAL_TYPE).alias("gross_profit"))


def _periods_of(ts: str, as_of: datetime | str) -> Column:
    """The periods containing ``as_of`` that a time of the same year falls in."""
    return F.array_compact(F.array(
        F.when(in_period(ts, as_of, "day"), F.lit("day")),
        F.when(in_period(ts, as_of, "month"), F.lit("month")),
        F.lit("year")))


def _all_periods(sums: DataFrame) -> DataFrame:
    """Counters per period with profits, one row for each period, zeros where it has none."""
    zero = F.lit(0).cast(TOTAL_TYPE)
    periods = constant_rows(sums.sparkSession, ["period", "period_order"],
                            [("day", 0), ("month", 1), ("year", 2)])
    out = periods.join(sums, "period", "left").select(
        "period", "period_order",
        F.coalesce("sale_count", F.lit(0).cast("bigint")).alias("sale_count"),
        F.coalesce("total_sales", zero).alias("total_sales"),
        F.coalesce("cogs", zero).alias("cogs"),
        F.coalesce("total_expenses", zero).alias("total_expenses"))
    return (out.withColumn("gross_profit", (F.col("total_sales") - F.col("cogs")).cast(TOTAL_TYPE))
            .withColumn("net_profit",
                        (F.col("gross_profit") - F.col("total_expenses")).cast(TOTAL_TYPE))
            .orderBy("period_order")
            .select("period", "sale_count", "total_sales", "cogs", "gross_profit",
                    "total_expenses", "net_profit"))


def period_kpis(checkouts: DataFrame, checkout_lines: DataFrame, products: DataFrame,
                expenses: DataFrame, as_of: datetime | str) -> DataFrame:
    """Dashboard counters for the day, month and year containing ``as_of``: always three rows.

    Both fact tables are read once, limited to the year; each fact row is
    tagged with every period it falls in and summed per period.
    """
    start, end = period_range(as_of, "year")
    zero = F.lit(0).cast(TOTAL_TYPE)
    sales = counted_sales(checkouts, checkout_lines, products, start, end).select(
        F.explode(_periods_of("created_at", as_of)).alias("period"), F.lit(1).alias("sale_count"),
        F.col("total_sales").cast(TOTAL_TYPE).alias("total_sales"),
        F.col("cogs").cast(TOTAL_TYPE).alias("cogs"), zero.alias("total_expenses"))
    spent = expenses.filter(in_range("created_at", start, end)).select(
        F.explode(_periods_of("created_at", as_of)).alias("period"), F.lit(0).alias("sale_count"),
        zero.alias("total_sales"), zero.alias("cogs"),
        F.col("amount").cast(TOTAL_TYPE).alias("total_expenses"))
    sums = sales.unionByName(spent).groupBy("period").agg(
        F.sum("sale_count").cast("bigint").alias("sale_count"),
        total_of(F.col("total_sales")).alias("total_sales"),
        total_of(F.col("cogs")).alias("cogs"),
        total_of(F.col("total_expenses")).alias("total_expenses"))
    return _all_periods(sums)


def daily_totals(checkouts: DataFrame, checkout_lines: DataFrame, products: DataFrame,
                 expenses: DataFrame) -> DataFrame:
    """day, sale_count, total_sales, cogs and total_expenses of every day with sales or expenses."""
    zero = F.lit(0).cast(TOTAL_TYPE)
    sold = counted_sales(checkouts, checkout_lines, products).groupBy("day").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("total_sales").alias("total_sales"), F.sum("cogs").alias("cogs"))
    return sold.join(_expenses_in(expenses, None, None), "day", "full").select(
        "day", F.coalesce("sale_count", F.lit(0).cast("bigint")).alias("sale_count"),
        *[F.coalesce(F.col(c).cast(TOTAL_TYPE), zero).alias(c) for c in ("total_sales", "cogs", "total_expenses")])


def kpis_of_totals(totals: DataFrame, as_of: datetime | str) -> DataFrame:
    """The counters of :func:`period_kpis` from :func:`daily_totals` with their ``month``."""
    start, end = period_range(as_of, "year")
    year = totals.where(F.col("month").between(start.year * 100 + 1, start.year * 100 + 12))
    tagged = year.withColumn("at", F.col("day").cast("timestamp_ntz")).withColumn(
        "period", F.explode(_periods_of("at", as_of)))
    return _all_periods(tagged.groupBy("period").agg(
        F.sum("sale_count").alias("sale_count"),
        *[total_of(F.col(c)).alias(c) for c in ("total_sales", "cogs", "total_expenses")]))
