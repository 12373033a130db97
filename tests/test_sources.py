import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillhouse.sources import SHOP_TABLES, load_tables, typed_scan
from tillhouse.sources.tables import SchemaMismatchError

from tests.conftest import rows


def test_load_tables_reports_and_registers(spark, small_folder):
    report = {r["table_name"]: r for r in rows(load_tables(spark, small_folder))}
    assert set(report) == set(SHOP_TABLES) and all(r["conforms"] for r in report.values())
    assert report["products"]["row_count"] == spark.table("products").count()


def test_load_tables_refuses_changed_types(spark, small_folder):
    out = tempfile.mkdtemp(prefix="tables-")
    # deliberately altered copies of two tables, made for the test
    for t in SHOP_TABLES:
        df = spark.read.parquet(os.path.join(small_folder, f"{t}.parquet"))
        if t == "expenses":
            df = df.withColumn("amount", F.col("amount").cast("double"))
        if t == "categories":
            df = df.drop("created_at")
        df.write.parquet(os.path.join(out, f"{t}.parquet"))
    report = {r["table_name"]: r for r in rows(load_tables(spark, out, register=False))}
    assert not report["expenses"]["conforms"] and report["expenses"]["row_count"] is None
    assert not report["categories"]["conforms"] and report["products"]["conforms"]
    with pytest.raises(SchemaMismatchError) as err:
        load_tables(spark, out, register=False, fail_on_mismatch=True)
    assert "expenses" in str(err.value) and "categories" in str(err.value)


def test_typed_scan_csv_round_trip(spark, small_folder):
    out = tempfile.mkdtemp(prefix="csv-")
    typed_scan(spark, "expenses", small_folder).write.option("header", "true").csv(
        os.path.join(out, "expenses.csv"))
    back = typed_scan(spark, "expenses", out, fmt="csv")
    assert back.schema == typed_scan(spark, "expenses", small_folder).schema
    assert back.count() == typed_scan(spark, "expenses", small_folder).count()


def test_jdbc_reads_are_split_by_id_range():
    from tillhouse.sources import jdbc_options
    # a made-up database address for the test; nothing connects to it
    opts = jdbc_options("checkouts", "jdbc:postgresql://db.invalid/shop", user="reader",
                        id_bounds=(1, 1_000_000), num_partitions=64)
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "64"
    assert (opts["lowerBound"], opts["upperBound"]) == ("1", "1000000")
    assert "partitionColumn" not in jdbc_options("checkouts", "jdbc:postgresql://db.invalid/shop")
