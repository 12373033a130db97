"""Sales checks, baskets, purchase plans and the admission of suppliers and categories."""

import json
import re
from datetime import datetime as d
from decimal import Decimal

from tests.conftest import assert_matches_sql, duck_for, rows
from tillhouse.operators import forms, planning as operators
from tillhouse.plans import forms as form_jobs, planning
from tillhouse.sources.schemas import SCHEMAS


def test_sales_and_baskets_match_sql(spark, folder, duck, odd_folder):
    for at, con in ((folder, duck), (odd_folder, duck_for(odd_folder))):
        assert_matches_sql(planning.reconcile_sales(spark, at), con, planning.RECONCILE_SALES_SQL)
        assert_matches_sql(planning.bought_together(spark, at), con, planning.BOUGHT_TOGETHER_SQL)


def table(spark, name, *found):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in found], schema)


def test_pairs_are_dealt_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(operators, "ROWS_PER_TASK", 1000)
    # Made-up sales: a hundred baskets of the same twenty products make 19,000 pairs of 2,000 lines.
    products = table(spark, "products", *[dict(id=i) for i in range(20)])
    sales = table(spark, "checkouts", *[dict(id=i, status="completed") for i in range(100)])
    lines = table(spark, "checkout_lines", *[dict(id=i, sale_id=i // 20, product_id=i % 20) for i in range(2000)])
    found = operators.bought_together(sales, lines, products)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(product_a#\d+L, product_b#\d+L, (\d+)\), REPARTITION_BY_NUM", plan) == ["19"]
    assert [tuple(r)[2:] for r in found.collect()] == [(100, 100, 100, 1.0)] * 190


def test_restock_plan_by_hand(spark):
    products = table(spark, "products", *[
        dict(id=i, status=s, quantity=q, threshold=t, unit_per_carton=u)
        for i, s, q, t, u in ((1, "active", 2, 10, 6), (2, "active", 5, 5, 0), (3, "inactive", 0, 5, 1),
                              (4, "active", 0, None, 1))])
    sales = table(spark, "checkouts", dict(id=1, status="completed", created_at=d(2025, 1, 20)),
                  dict(id=2, status="completed", created_at=d(2024, 12, 2)))
    lines = table(spark, "checkout_lines", dict(id=1, sale_id=1, product_id=1, quantity=2, apply_to="carton"),
                  dict(id=2, sale_id=2, product_id=1, quantity=90, apply_to="unit"))
    bought = table(spark, "purchases", *[dict(id=i, product_id=1, supplier_id=i, unit_cost=Decimal(i), status=s,
                                              created_at=t)
                                         for i, s, t in ((7, "purchase", d(2025, 1, 1)), (8, "reverse", d(2025, 1, 2)),
                                                         (9, "purchase", None))])
    plan = operators.restock_plan(products, sales, lines, bought, d(2025, 1, 31)).orderBy("product_id")
    assert [tuple(r) for r in plan.collect()] == [
        (1, 2, 10, 12, 20, 4, 7, Decimal(7), Decimal(168)), (2, 5, 5, 0, 0, 0, None, None, None)]


def test_categories_and_suppliers_by_hand(spark, folder):
    # Posts made up for this test.
    names = ["Tea", "tea", "SNACKS", "snacks ", ""]
    posts = table(spark, "form_posts", *[
        dict(post_id=i, form="category", user_id=1, posted_at=d(2025, 1, 1), body=json.dumps({"category": n}))
        for i, n in enumerate(names)])
    known = table(spark, "categories", dict(id=40, name="Snacks"))
    found = forms.admit_new_categories(posts, known).orderBy("post_id").collect()
    assert [(r.verdict, r.name, r.category_id) for r in found] == [
        ("added", "tea", 41), ("duplicate_in_batch", "tea", None), ("exists", "snacks", None),
        ("added", "snacks ", 42), ("invalid", None, None)]
    made = rows(form_jobs.admit_new_suppliers(spark, folder))
    ids = sorted(r["supplier_id"] for r in made if r["verdict"] == "added")
    assert ids and ids == list(range(ids[0], ids[0] + len(ids)))
    assert all(r["name"] is None for r in made if r["verdict"] != "added")
