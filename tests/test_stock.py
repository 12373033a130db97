import os
import tempfile

import pytest

from tillhouse.operators import inventory
from tillhouse.plans import stock

from tests.conftest import assert_matches_sql, duck_for, rows

CASES = [
    ("stock_ledger", stock.STOCK_LEDGER_SQL),
    ("deplete_stock", stock.DEPLETE_STOCK_SQL),
    ("receive_purchases", stock.RECEIVE_PURCHASES_SQL),
    ("purchase_expenses", stock.purchase_expenses_sql()),
    ("cost_changes", stock.COST_CHANGES_SQL),
    ("stock_transitions", stock.STOCK_TRANSITIONS_SQL),
    ("expire_promos", stock.expire_promos_sql()),
    ("purge_held_carts", stock.purge_held_carts_sql()),
    ("nightly_maintenance", stock.nightly_maintenance_sql()),
    ("line_totals", stock.LINE_TOTALS_SQL),
    ("purchase_totals", stock.PURCHASE_TOTALS_SQL),
    ("reverse_purchases", stock.reverse_purchases_sql()),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stock_job_matches_sql(spark, folder, duck, name, sql):
    assert_matches_sql(getattr(stock, name)(spark, folder), duck, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stock_job_matches_sql_on_odd_rows(spark, odd_folder, name, sql):
    assert_matches_sql(getattr(stock, name)(spark, odd_folder), duck_for(odd_folder), sql)


def test_ledger_closing_balance_equals_stock_after_movements(spark, folder):
    t = stock.ShopTables(spark, folder)
    ledger = inventory.stock_ledger(t.products, t.purchases, t.checkouts, t.checkout_lines)
    last = {r["product_id"]: r["balance"] for r in rows(
        ledger.groupBy("product_id").agg(inventory.F.max_by("balance", inventory.F.struct("ts", "kind", "source_id")).alias("balance")))}
    moved = {r["product_id"]: r["d"] for r in rows(ledger.groupBy("product_id").agg(inventory.F.sum("delta").alias("d")))}
    opening = {r["id"]: r["quantity"] for r in rows(t.products)}
    assert last and all(last[p] == opening[p] + moved[p] for p in last)


def test_nightly_rerun_changes_nothing(spark, small_folder):
    out = tempfile.mkdtemp(prefix="nightly-", dir=os.environ.get("TMPDIR", "/tmp"))
    first = {r["task"]: r["affected_rows"] for r in rows(stock.nightly_maintenance(spark, small_folder, out=out))}
    assert first["stock_sweep"] > 0 and first["promo_expiry"] > 0
    # the second run reads the written tables (and the untouched inputs for the rest)
    merged = tempfile.mkdtemp(prefix="nightly2-", dir=os.environ.get("TMPDIR", "/tmp"))
    t = stock.ShopTables(spark, small_folder)
    from tillhouse.sources import write_table
    for name in ("products", "product_promos", "hold_carts"):
        write_table(spark.read.parquet(f"{out}/{name}.parquet"), merged, name)
    again = {r["task"]: r["affected_rows"] for r in rows(stock.nightly_maintenance(spark, merged))}
    assert again == {"stock_sweep": 0, "promo_expiry": 0, "held_cart_purge": 0}
    assert t.products.count() == spark.read.parquet(f"{out}/products.parquet").count()


def test_crossings_and_current_stock_match_sql(spark, folder, duck, odd_folder):
    for f, con in ((folder, duck), (odd_folder, duck_for(odd_folder))):
        assert_matches_sql(stock.stock_crossings(spark, f), con, stock.STOCK_CROSSINGS_SQL)
        assert_matches_sql(stock.current_stock(spark, f), con, stock.CURRENT_STOCK_SQL)
