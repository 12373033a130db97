"""Live daily revenue, cost and gross profit as checkout lines stream in.

The line stream is joined to the (static) completed headers and product ids,
then summed per day in Spark's checkpointed state store.  Each micro-batch
writes the complete per-day table (one row per calendar day, so small) to its
own batch folder; readers take the newest batch.  Lines joined to headers that
are not completed, or to removed products, never count, as in the batch
report; the batch report also repairs anything a stream missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, line_amount
from tillhouse.operators.profit import completed_headers
from tillhouse.sources import ShopTables
from tillhouse.plans.reports import DAILY_GROSS_PROFIT_SQL
from tillhouse.streaming.common import batch_writer, read_batches, run_folder, run_to_end, table_stream

RESULT_SCHEMA = "day date, total_sales decimal(20,2), cogs decimal(20,2), gross_profit decimal(20,2)"


def daily_sales_stream(lines: DataFrame, checkouts: DataFrame, products: DataFrame) -> DataFrame:
    """Streaming aggregate: day, total_sales, cogs, gross_profit."""
    heads = completed_headers(checkouts).select("sale_id", F.to_date("created_at").alias("day"))
    ids = products.select(F.col("id").alias("product_id"))
    counted = lines.join(ids, "product_id").join(heads, "sale_id")
    return (counted.groupBy("day")
            .agg(F.sum(line_amount("quantity", "selling_price")).cast(TOTAL_TYPE).alias("total_sales"),
                 F.sum(line_amount("quantity", "cost_price")).cast(TOTAL_TYPE).alias("cogs"))
            .withColumn("gross_profit", (F.col("total_sales") - F.col("cogs")).cast(TOTAL_TYPE)))


def latest_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The per-day table as of the newest committed batch."""
    rows = read_batches(spark, sink, RESULT_SCHEMA)
    newest = rows.agg(F.max("batch_id")).scalar()
    return rows.filter(F.col("batch_id") == newest).drop("batch_id")


def run_stream_daily_sales(spark: SparkSession, folder: str, landing: str | None = None,
                           run: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available lines (from ``landing``, or the folder's line table) and
    return the running totals.  Re-running with the same ``run`` folder resumes."""
    t = ShopTables(spark, folder)
    base = run_folder(spark, "stream_daily_sales", run)
    lines = table_stream(spark, "checkout_lines", folder, landing, max_files_per_trigger)
    agg = daily_sales_stream(lines, t.checkouts, t.products)
    writer = agg.writeStream.outputMode("complete").foreachBatch(batch_writer(f"{base}/totals"))
    run_to_end(writer, f"{base}/checkpoint")
    return latest_totals(spark, f"{base}/totals")


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return run_stream_daily_sales(spark, folder)


# Checking SQL: once every line is in, the totals equal the batch daily gross profit.
STREAM_DAILY_SALES_SQL = DAILY_GROSS_PROFIT_SQL
