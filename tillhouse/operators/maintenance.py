"""The shop's timed jobs: promotion expiry and the purge of old parked carts.

(The low-stock sweep is :func:`tillhouse.operators.inventory.stock_transitions`.)
Each job is a filter over its table at an explicit moment ``as_of``, so
running it twice at the same moment over the written result changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import ntz, parse_moment

HOLD_LIFETIME = timedelta(days=1)


def expire_promos(product_promos: DataFrame, as_of: datetime | str) -> DataFrame:
    """id, product_id, end_at of enabled promotions that ended at or before ``as_of``."""
    return product_promos.filter(F.col("status") & (F.col("end_at") <= ntz(as_of))).select(
        "id", "product_id", "end_at")


def disable_promos(product_promos: DataFrame, expired: DataFrame) -> DataFrame:
    """product_promos with status false for the expired rows."""
    gone = expired.select("id", F.lit(True).alias("_gone"))
    return (product_promos.join(gone, "id", "left")
            .withColumn("status", F.when(F.col("_gone"), F.lit(False)).otherwise(F.col("status")))
            .select(*product_promos.columns))


def purge_held_carts(hold_carts: DataFrame, as_of: datetime | str,
                     lifetime: timedelta = HOLD_LIFETIME) -> DataFrame:
    """Held carts created at or after ``as_of − lifetime``, or without a time."""
    cutoff = parse_moment(as_of) - lifetime
    return hold_carts.filter(F.col("created_at").isNull() | (F.col("created_at") >= ntz(cutoff)))
