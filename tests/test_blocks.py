"""Tables stored in blocks: edits, pages and searches that leave most of the table alone."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tillhouse.operators import listings
from tillhouse.operators.blocks import BlockTable
from tillhouse.plans import catalog, forms
from tillhouse.sources import ShopTables

from tests.conftest import assert_matches_sql, duck_for, rows

SEARCHED = ("name", "barcode", "status")


@pytest.fixture(scope="module")
def stored(spark, folder, tmp_path_factory):
    table = BlockTable(spark, str(tmp_path_factory.mktemp("blocks")), "products", block_ids=37, searched=SEARCHED)
    table.load(ShopTables(spark, folder).products)
    return table


def test_jobs_match_sql(spark, folder, odd_folder):
    for at in (folder, odd_folder):
        duck = duck_for(at)
        assert_matches_sql(catalog.stored_page(spark, at), duck, catalog.sorted_page_sql(), ordered=True)
        assert_matches_sql(catalog.stored_search(spark, at), duck, catalog.TABLE_SEARCH_SQL)
    assert_matches_sql(catalog.stored_edits(spark, folder), duck_for(folder), forms.APPLY_PRODUCT_EDITS_SQL)


def test_every_page_equals_the_sorted_listing(spark, folder, stored):
    products = ShopTables(spark, folder).products
    n = products.count()
    for page, size in ((1, 10), (2, 30), (n // 7, 7), (n // 7 + 1, 7), (1, 2 * n), (n + 1, 1)):
        assert rows(stored.page(page, size)) == rows(listings.sorted_page(products, page, size))


def test_a_deep_page_reads_one_or_two_blocks(stored):
    scan = next(line for line in stored.page(9, 10)._jdf.queryExecution().executedPlan().toString().splitlines()
                if "PartitionFilters" in line)
    filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "block" in filters and filters.count(",") <= 2


@pytest.mark.parametrize("text", ["biscuit 20", "a", "20  BISCUIT", "  ", "act", "é", "zzzz", "in 1", "%", "tive"])
def test_searches_equal_the_scan(spark, folder, stored, text):
    products = ShopTables(spark, folder).products
    assert sorted(rows(stored.search(text)), key=str) == sorted(
        rows(listings.table_search(products, text, list(SEARCHED))), key=str)


def test_an_edit_leaves_other_blocks_alone(spark, folder, tmp_path):
    products = ShopTables(spark, folder).products
    table = BlockTable(spark, str(tmp_path), "products", block_ids=37, searched=SEARCHED)
    table.load(products)

    def files():
        return {(f, os.stat(f).st_mtime_ns) for f in glob.glob(f"{tmp_path}/products.parquet/*/*.parquet")}

    before, at = files(), products.agg(F.min("id")).first()[0]
    changes = spark.createDataFrame([(at, "Made-up name", 1), (10**9, "nobody", 1)], "id bigint, name string, seq int")
    table.update(changes, ["seq"], ["name"])
    assert {f.split("/")[-2] for f, _ in files() ^ before} == {f"block={at // 37}"}
    assert table.rows().count() == products.count()
    assert [r.id for r in table.search("made-up").collect()] == [at]
