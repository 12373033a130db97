"""Exports: report rows rendered as text for people, written as one CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import day_label, naira


def format_report(df: DataFrame, money_columns: list[str], date_column: str = "day") -> DataFrame:
    """Money columns as '₦1,234.50' text ('-₦…' when negative) plus a 'Mar-02-2025' day label."""
    cols = []
    for c in df.columns:
        cols.append(naira(c).alias(c) if c in money_columns else F.col(c))
        if c == date_column:
            cols.append(day_label(c).alias("day_label"))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, order_by: list[str]) -> str:
    """Write ``df`` as a single CSV file with a header, in ``order_by`` order.

    Only for report-sized results (one row per calendar day here): the rows
    are brought into one partition so the file comes out whole and ordered.
    """
    df.orderBy(*order_by).coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
    return path
