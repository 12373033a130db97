"""Exact decimal money arithmetic.

Line amounts are ``int × decimal(10,2)``; totals are returned as
``decimal(20,2)``, which holds any realistic shop total while staying exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(20,2)"
MONEY_TYPE = "decimal(10,2)"


def as_total(col: Column | str) -> Column:
    """Cast an amount to the total type."""
    return F.col(col).cast(TOTAL_TYPE) if isinstance(col, str) else col.cast(TOTAL_TYPE)


def line_amount(quantity: str | Column, price: str | Column) -> Column:
    """``quantity × price``, exact."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def total_of(amount: Column) -> Column:
    """``sum(amount)`` as a total, 0 for an empty group."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def zero_total() -> Column:
    return F.lit(0).cast(TOTAL_TYPE)
