"""Promotion posts, staff updates and the backlog of all forms."""

import json
import os
import shutil
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillhouse.operators import forms
from tillhouse.plans import backlog
from tillhouse.sources import SHOP_TABLES, ShopTables

from tests.conftest import assert_matches_sql, duck_for, rows

POSTS = "post_id bigint, form string, user_id bigint, posted_at timestamp_ntz, body string"


@pytest.mark.parametrize("data", ["folder", "odd_folder"])
@pytest.mark.parametrize("job,sql", [("post_promos", backlog.POST_PROMOS_SQL),
                                     ("apply_staff_updates", backlog.APPLY_STAFF_UPDATES_SQL)])
def test_job_matches_sql(spark, request, data, job, sql):
    path = request.getfixturevalue(data)
    assert_matches_sql(getattr(backlog, job)(spark, path), duck_for(path), sql)


def _promo(day, end, product="1", **more):
    # a made-up promotion form for the test
    body = {"product_id": product, "discount_type": "fiat", "applied_to": "unit", "discount": "5.005",
            "start_at": "2024-01-01", "end_at": end, **more}
    return datetime(2025, 1, day), json.dumps(body)


def test_a_product_has_one_running_promotion(spark):
    promos = spark.createDataFrame(
        [(7, 2, "fiat", "unit", None, datetime(2025, 1, 1), datetime(2025, 1, 10), False)],
        "id bigint, product_id bigint, discount_type string, applies_to string, discount_value decimal(10,2), "
        "start_at timestamp_ntz, end_at timestamp_ntz, status boolean")
    products = spark.createDataFrame([(1,), (2,)], "id bigint")
    made = [("promo", *_promo(1, "2024-06-01")),               # over before it is posted: blocks nothing
            ("promo", *_promo(2, "2025-01-05")),
            ("promo", *_promo(3, "2025-01-31")),                # refused, so it does not block the next
            ("promo", *_promo(5, "2025-01-09")),
            ("promo", *_promo(5, "2025-01-09", "3")),
            ("promo", *_promo(9, "2025-02-01", "2")),
            ("promo_edit", *_promo(9, "2025-02-01", "2", id="7")),
            ("promo_edit", *_promo(8, "2025-03-01", "2", id="7")),
            ("promo_edit", *_promo(9, "2025-02-01", "2", id="8")),
            ("promo_edit", *_promo(10, "2025-02-01", "2", id="7")),
            ("promo", *_promo(10, "2025-02-01", "2")),
            ("promo", datetime(2025, 1, 1), "{} x")]
    posts = spark.createDataFrame([(i, f, 1, at, b) for i, (f, at, b) in enumerate(made, 1)], POSTS)
    posted = forms.post_promos(posts, promos, products)
    got = {r["post_id"]: (r["verdict"], r["promo_id"]) for r in rows(posted)}
    assert got == {1: ("added", 8), 2: ("added", 9), 3: ("busy", None), 4: ("added", 10),
                   5: ("unknown_product", None), 6: ("busy", None), 7: ("updated", 7), 8: ("updated", 7),
                   9: ("unknown_promo", None), 10: ("not_running", None), 11: ("added", 11), 12: ("invalid", None)}
    after = {r["id"]: r for r in rows(forms.after_promo_posts(posted, promos)[0])}
    assert len(after) == 5 and after[7]["end_at"] == datetime(2025, 2, 1) and after[7]["status"] is False
    assert str(after[8]["discount_value"]) == "5.01" and after[8]["status"] is True


def test_staff_updates_keep_emails_and_phones_apart(spark):
    admins = spark.createDataFrame(
        [(i, f"n{i}", f"u{i}", f"e{i}@shop.example", f"080000000{i:02d}", "male", "here", "staff") for i in (1, 2, 3)],
        "id bigint, fullname string, username string, email string, phone string, gender string, location string, "
        "role string")

    def form(staff, email, phone):
        # a made-up staff update for the test
        return json.dumps({"id": staff, "fname": "Ada", "username": "ada", "email": f"{email}@shop.example",
                           "mobile": f"080000000{phone}", "address": "1 road", "gender": "female"})

    made = [form("1", "new", "10"), form("1", "new", "11"), form("2", "new", "12"), form("3", "e1", "13"),
            form("9", "x", "14"), form("3", "e3", "03"), form("3", "free", "12"), "[]"]
    posts = spark.createDataFrame([(i, "staff_update", 1, datetime(2025, 1, i), b) for i, b in enumerate(made, 1)],
                                  POSTS)
    judged = forms.apply_staff_updates(posts, admins)
    got = {r["post_id"]: (r["verdict"], r["staff_id"], r["wins"]) for r in rows(judged)}
    # post 7 loses its phone to post 3, although that post was itself refused as a duplicate
    assert got == {1: ("updated", 1, False), 2: ("updated", 1, True), 3: ("duplicate_in_batch", 2, False),
                   4: ("taken", 3, False), 5: ("unknown_staff", None, False), 6: ("updated", 3, True),
                   7: ("duplicate_in_batch", 3, False), 8: ("invalid", None, False)}
    after = {r["id"]: r for r in rows(forms.after_staff_updates(judged, admins))}
    assert after[1]["phone"] == "08000000011" and after[1]["role"] == "staff" and after[2]["fullname"] == "n2"


def test_backlog_posts_every_form_once(spark, small_folder):
    t = ShopTables(spark, small_folder)
    out = tempfile.mkdtemp(prefix="out-")
    counts = rows(backlog.post_form_backlog(spark, small_folder, out=out))
    assert sum(r["post_count"] for r in counts) == t.form_posts.count()
    assert all(r["applied_count"] + r["refused_count"] == r["post_count"] for r in counts)
    applied = {r["form"]: r["applied_count"] for r in counts}

    def read(name):
        return spark.read.parquet(os.path.join(out, f"{name}.parquet"))

    grown = {"products": ["product"], "purchases": ["purchase", "reversal"], "product_promos": ["promo"],
             "suppliers": ["supplier"], "admins": ["staff"], "expenses": ["expense", "purchase"]}
    for name, by in grown.items():
        state = read(name)
        assert state.count() == t[name].count() + sum(applied.get(f, 0) for f in by)
        assert state.select("id").distinct().count() == state.count()
        assert state.columns == t[name].columns
    assert read("activity_logs").count() == sum(applied.values())
    refused = read("refused_form_posts")
    assert refused.count() == sum(r["refused_count"] for r in counts)
    assert refused.filter(F.col("reason").isNull()).count() == 0
    for name in SHOP_TABLES:
        source = os.path.join(small_folder, f"{name}.parquet")
        if not os.path.exists(os.path.join(out, f"{name}.parquet")):
            shutil.copy(source, out)
    done = {r["post_id"] for r in rows(read("applied_form_posts"))}
    again = tempfile.mkdtemp(prefix="out-")
    backlog.post_form_backlog(spark, out, out=again)
    second = {r["post_id"] for r in rows(spark.read.parquet(f"{again}/form_decisions.parquet"))}
    assert done and not done & second
