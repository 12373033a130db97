"""Profit reports from facts stored by month, and daily totals that are kept up to date.

Each job loads the shop tables of ``folder`` into a new store first, unless it is given the
``store`` of earlier loads.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import constant_rows
from tillhouse.functions.periods import period_range
from tillhouse.operators import profit
from tillhouse.plans import DEFAULT_AS_OF
from tillhouse.session import shared_work_dir
from tillhouse.sources import ShopTables
from tillhouse.sources.monthly import FACTS, STRAY, MonthlySales, month_of, overwrite_partitions
from tillhouse.sources.tables import read_if_written, table_path

DAILY_TOTALS_SQL = """
WITH sale AS (
  SELECT c.id, CAST(c.created_at AS DATE) AS day, SUM(l.quantity * l.selling_price) AS s, SUM(l.quantity * l.cost_price) AS k
  FROM checkout_lines l JOIN checkouts c ON l.sale_id = c.id
  WHERE c.status = 'completed' AND c.created_at IS NOT NULL AND l.product_id IN (SELECT id FROM products)
  GROUP BY c.id, c.created_at),
sold AS (SELECT day, COUNT(*) AS n, SUM(s) AS s, SUM(k) AS k FROM sale GROUP BY day),
spent AS (SELECT CAST(created_at AS DATE) AS day, SUM(amount) AS e FROM expenses WHERE created_at IS NOT NULL GROUP BY 1)
SELECT day, CAST(COALESCE(n, 0) AS BIGINT) AS sale_count, CAST(COALESCE(s, 0) AS DECIMAL(20,2)) AS total_sales,
       CAST(COALESCE(k, 0) AS DECIMAL(20,2)) AS cogs, CAST(COALESCE(e, 0) AS DECIMAL(20,2)) AS total_expenses
FROM sold FULL JOIN spent USING (day)
"""


def _store(spark: SparkSession, folder: str, store: str | None) -> MonthlySales:
    if store:
        return MonthlySales(spark, store)
    t, sales = ShopTables(spark, folder), MonthlySales(spark, f"{shared_work_dir(spark)}/monthly-{uuid.uuid4().hex}")
    sales.load("all", t.checkouts, t.checkout_lines, t.expenses)
    return sales


def stored_sale_profit(spark: SparkSession, folder: str, store: str | None = None, period: str = "month",
                       as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Profit of each sale of a period; only the period's months are read, of sales and of lines."""
    sales, (start, end) = _store(spark, folder, store), period_range(as_of, period)
    return profit.sale_profit(sales.within("checkouts", start, end), sales.within("checkout_lines", start, end),
                              ShopTables(spark, folder).products, period, as_of)


def stored_month_series(spark: SparkSession, folder: str, store: str | None = None,
                        as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Profit of each day of a month, from that month's partitions."""
    sales, (start, end) = _store(spark, folder, store), period_range(as_of, "month")
    heads, lines, expenses = [sales.within(table, start, end) for table in FACTS]
    return profit.month_profit_series(heads, lines, ShopTables(spark, folder).products, expenses, as_of).orderBy("day")


def cashier_sale_profit(spark: SparkSession, folder: str, user_id: int, store: str | None = None) -> DataFrame:
    """Profit of each completed sale of one cashier; the months with such sales prune the lines."""
    sales = _store(spark, folder, store)
    heads = sales.table("checkouts").where(F.col("user_id") == user_id)
    return profit.profit_of_sales(profit.counted_sales(heads, sales.lines_of(heads), ShopTables(spark, folder).products))


def stale_months(sales: MonthlySales, products: DataFrame) -> list[int]:
    """Months whose totals a new batch, or a product added to or removed from the catalogue, changes."""
    spark, found = products.sparkSession, None
    for table in FACTS:
        parts = sales.table(table).select("month", "batch").distinct().withColumn("source", F.lit(table))
        found = parts if found is None else found.unionByName(parts)
    seen = read_if_written(spark, sales.folder, "totalled_batches")
    if seen is None:
        return sorted(r.month for r in found.select("month").distinct().collect())
    new = found.join(seen, ["month", "source", "batch"], "left_anti").select("month")
    ids = products.select(F.col("id").alias("product_id"), F.lit(True).alias("known")).distinct()
    sold = read_if_written(spark, sales.folder, "totalled_products").join(ids, "product_id", "left")
    changed = sold.where(F.col("counted") != F.coalesce("known", F.lit(False))).select("month")
    months = {r.month for r in new.unionByName(changed).distinct().collect()}
    if STRAY in months:
        # Lines that came apart from their sale count in its month.
        stray = sales.table("checkout_lines").where(F.col("month") == STRAY).select("sale_id")
        heads = sales.table("checkouts").join(stray, F.col("id") == F.col("sale_id"), "left_semi")
        months |= {r.month for r in heads.select("month").distinct().collect()}
    return sorted(months)


def refresh_daily_totals(sales: MonthlySales, products: DataFrame) -> list[int]:
    """Compute the totals of stale months again and store them; returns those months.

    What the totals cover is noted last, so a run that fails half-way is simply repeated.
    """
    spark, months = products.sparkSession, stale_months(sales, products)
    if not months:
        return months
    chosen = {table: sales.table(table).where(F.col("month").isin(months)) for table in FACTS}
    lines = sales.table("checkout_lines").where(F.col("month").isin([*months, STRAY]))
    totals = profit.daily_totals(chosen["checkouts"], lines, products, chosen["expenses"])
    # A row without a day for each month replaces it even if nothing in it counts any more.
    kept = constant_rows(spark, ["month"], [(m,) for m in months]).select(F.col("month").cast("int").alias("month"))
    overwrite_partitions(totals.withColumn("month", month_of("day")).unionByName(kept, allowMissingColumns=True),
                         table_path(sales.folder, "daily_totals"), "month")
    ids = products.select(F.col("id").alias("product_id"), F.lit(True).alias("known")).distinct()
    counted = chosen["checkout_lines"].where("product_id IS NOT NULL").select("month", "product_id").distinct().join(
        ids, "product_id", "left").select("month", "product_id", F.coalesce("known", F.lit(False)).alias("counted"))
    overwrite_partitions(counted, table_path(sales.folder, "totalled_products"), "month")
    batches = None
    for table in FACTS:
        part = chosen[table].select("month", "batch").distinct().withColumn("source", F.lit(table))
        batches = part if batches is None else batches.unionByName(part)
    overwrite_partitions(batches, table_path(sales.folder, "totalled_batches"), "month")
    return months


def _daily_totals(spark: SparkSession, folder: str, store: str | None) -> DataFrame:
    sales = _store(spark, folder, store)
    refresh_daily_totals(sales, ShopTables(spark, folder).products)
    return spark.read.parquet(table_path(sales.folder, "daily_totals")).where("day IS NOT NULL")


def stored_daily_totals(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Sales, cost and expenses of each day, computed again only for months that changed."""
    return _daily_totals(spark, folder, store).drop("month")


def stored_period_kpis(spark: SparkSession, folder: str, store: str | None = None,
                       as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The dashboard counters of a day, its month and its year, from the stored daily totals."""
    return profit.kpis_of_totals(_daily_totals(spark, folder, store), as_of)
