"""Per-cashier daily figures from the checkout headers and parked carts.

Headers are counted with their stored total, with or without lines; the lines
table is never read.  NULL cashiers form their own group; rows without a time
are left out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.functions.periods import ntz


def _restrict(df: DataFrame, ts: str, day: date | str | None, user_id: int | None) -> DataFrame:
    cond = F.col(ts).isNotNull()
    if day is not None:
        d = date.fromisoformat(str(day)) if not isinstance(day, date) else day
        # a range on the raw column reaches the scan; to_date(ts) = d would not
        cond = cond & (F.col(ts) >= ntz(d.isoformat())) & (F.col(ts) < ntz(
            date.fromordinal(d.toordinal() + 1).isoformat()))
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    return df.filter(cond)


def cashier_daily_sales(checkouts: DataFrame, day: date | str | None = None,
                        user_id: int | None = None) -> DataFrame:
    """user_id, day, sale_count, total_amount of completed checkouts."""
    done = _restrict(checkouts.filter(F.col("status") == "completed"), "created_at", day, user_id)
    return done.groupBy("user_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"))


def cashier_payment_mix(checkouts: DataFrame, day: date | str | None = None,
                        user_id: int | None = None) -> DataFrame:
    """user_id, day, payment_method (as stored), sale_count of completed checkouts."""
    done = _restrict(checkouts.filter(F.col("status") == "completed"), "created_at", day, user_id)
    return done.groupBy("user_id", F.to_date("created_at").alias("day"), "payment_method") \
        .agg(F.count(F.lit(1)).alias("sale_count"))


def cashier_held_carts(hold_carts: DataFrame, day: date | str | None = None,
                       user_id: int | None = None) -> DataFrame:
    """user_id, day, held_count: parked carts whatever their status or content."""
    held = _restrict(hold_carts, "created_at", day, user_id)
    return held.groupBy("user_id", F.to_date("created_at").alias("day")) \
        .agg(F.count(F.lit(1)).alias("held_count"))

