"""Checking sales, reading market baskets and planning purchases."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import ntz
from tillhouse.operators.inventory import sold_lines
from tillhouse.operators.listings import completed_checkouts


def reconcile_sales(checkouts: DataFrame, checkout_lines: DataFrame) -> DataFrame:
    """Checkouts of any status whose stored money disagrees with their lines, with all faults.

    Missing payments and change raise no fault that needs them.
    """
    amount = F.col("quantity").cast("decimal(10,0)") * F.col("selling_price")
    sums = checkout_lines.groupBy(F.col("sale_id").alias("id")).agg(F.sum(amount).alias("lines"))
    total = F.coalesce("lines", F.lit(0)).cast("decimal(20,2)")
    sales = checkouts.join(sums.withColumn("has_lines", F.lit(True)), "id", "left").select(
        F.col("id").alias("sale_id"), "user_id", "total_amount", total.alias("lines_total"),
        (F.col("total_amount") - total).cast("decimal(20,2)").alias("difference"),
        "has_lines", "paid_amount", "change_given")
    faults = F.array_compact(F.array(
        F.when(F.col("has_lines").isNull(), "no_lines"), F.when(F.col("difference") != 0, "total_differs"),
        F.when(F.col("paid_amount") < F.col("total_amount"), "underpaid"),
        F.when(F.col("change_given") != F.col("paid_amount") - F.col("total_amount"), "wrong_change")))
    return sales.select("sale_id", "user_id", "total_amount", "lines_total", "difference", faults.alias("faults")) \
        .where(F.size("faults") > 0)


ROWS_PER_TASK = 1_000_000
"""About how many lines, or pairs of products, one task holds in memory."""


def bought_together(checkouts: DataFrame, checkout_lines: DataFrame, products: DataFrame,
                    min_count: int = 2) -> DataFrame:
    """Pairs of products that share ``min_count`` completed baskets, and their lift over chance.

    Products in fewer baskets than that are left out before pairs are formed.  Lines and pairs
    are dealt over tasks by their number: rows this narrow look small to a shuffle that goes by bytes,
    however much memory counting them takes.
    """
    sales = completed_checkouts(checkouts).select(F.col("id").alias("sale_id"))
    known = products.select(F.col("id").alias("product_id"))
    cores = checkouts.sparkSession.sparkContext.defaultParallelism
    baskets = checkout_lines.join(sales, "sale_id", "left_semi").join(known, "product_id", "left_semi") \
        .select("sale_id", "product_id").repartition(max(cores, ceil(checkout_lines.count() / ROWS_PER_TASK)), "sale_id") \
        .distinct()
    n = baskets.agg(F.countDistinct("sale_id")).scalar()
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= min_count)
    common = baskets.join(counts, "product_id", "left_semi")
    size = F.col("count").cast("double")
    made = common.groupBy("sale_id").count().agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    tasks = max(cores, ceil(made / ROWS_PER_TASK))
    dealt = common.repartition(tasks, "sale_id")
    one, two = (dealt.select("sale_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = one.join(two, "sale_id").where("product_a < product_b").select("product_a", "product_b").repartition(
        tasks, "product_a", "product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("both_count")) \
        .where(F.col("both_count") >= min_count)
    for side in "ab":
        pairs = pairs.join(counts.toDF(f"product_{side}", f"count_{side}"), f"product_{side}")
    lift = F.col("both_count").cast("double") * n / (F.col("count_a").cast("double") * F.col("count_b"))
    return pairs.select("product_a", "product_b", "both_count", "count_a", "count_b", lift.alias("lift"))


def restock_plan(products: DataFrame, checkouts: DataFrame, checkout_lines: DataFrame, purchases: DataFrame,
                 as_of: datetime, days: int = 30) -> DataFrame:
    """What to order for each active product at or below its threshold.

    Enough to sell as much again as in the last ``days`` and end at the threshold, in whole
    cartons, with the supplier and unit cost of the latest delivery.
    """
    wanted = products.where("status = 'active' AND quantity <= threshold")
    recent = completed_checkouts(checkouts).where(
        (F.col("created_at") > ntz(as_of - timedelta(days=days))) & (F.col("created_at") <= ntz(as_of)))
    sold = sold_lines(recent, checkout_lines, wanted).groupBy("product_id").agg(F.sum("units").alias("sold"))
    latest = purchases.where("status = 'purchase'").groupBy("product_id").agg(
        F.max(F.struct("created_at", "id", "supplier_id", "unit_cost")).alias("last"))
    pack = F.when(F.col("unit_per_carton") >= 1, F.col("unit_per_carton")).otherwise(1).cast("bigint")
    plan = wanted.withColumnRenamed("id", "product_id").join(sold, "product_id", "left").join(
        latest, "product_id", "left").withColumn("units_sold", F.coalesce("sold", F.lit(0)).cast("bigint"))
    plan = plan.withColumn("units_needed", F.greatest(
        F.lit(0), F.col("units_sold") + F.col("threshold") - F.col("quantity")).cast("bigint"))
    plan = plan.withColumn("cartons", F.ceil(F.col("units_needed") / pack).cast("bigint"))
    units = (F.col("cartons") * pack).cast("decimal(18,0)")
    return plan.select(
        "product_id", "quantity", "threshold", "units_sold", "units_needed", "cartons",
        F.col("last.supplier_id").alias("supplier_id"), F.col("last.unit_cost").alias("unit_cost"),
        (units * F.col("last.unit_cost")).cast("decimal(20,2)").alias("order_cost"))
