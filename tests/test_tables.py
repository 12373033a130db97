from datetime import datetime

from tillhouse.operators import tables

from tests.conftest import rows

S = "id bigint, name string, status string, parent bigint"


def test_append_with_keys_numbers_in_order(spark):
    target = spark.createDataFrame([(5, "a", "active", None)], S)
    new = spark.createDataFrame([("c", datetime(2025, 1, 2)), ("b", datetime(2025, 1, 1))],
                                "name string, at timestamp_ntz")
    got = sorted((r["id"], r["name"], r["status"]) for r in rows(tables.append_with_keys(
        target, new, ["at", "name"], {"status": tables.F.lit("active")})))
    assert got == [(5, "a", "active"), (6, "b", "active"), (7, "c", "active")]


def test_apply_updates_latest_wins_and_can_write_null(spark):
    target = spark.createDataFrame([(1, "a", "x", None), (2, "b", "y", None)], S)
    changes = spark.createDataFrame([(1, "a1", 1), (1, None, 2), (9, "z", 3)],
                                    "id bigint, name string, seq int")
    got = {r["id"]: r["name"] for r in rows(tables.apply_updates(target, changes, ["id"], ["seq"], ["name"]))}
    assert got == {1: None, 2: "b"}


def test_set_status_and_restricted_delete(spark):
    target = spark.createDataFrame([(1, "a", "on", None), (2, "b", "on", None), (3, "c", "on", None)], S)
    ids = spark.createDataFrame([(1,), (1,), (3,), (8,)], "id bigint")
    got = {r["id"]: r["status"] for r in rows(tables.set_status(target, ids, "status", "off"))}
    assert got == {1: "off", 2: "on", 3: "off"}
    child = spark.createDataFrame([(10, "k", "on", 3)], S)
    kept, blocked = tables.delete_restricted(target, ids, [(child, "parent")])
    assert sorted(r["id"] for r in rows(kept)) == [2, 3]
    assert [r["id"] for r in rows(blocked)] == [3]


def test_delete_cascade_chain(spark):
    staff = spark.createDataFrame([(1, "a", "on", None), (2, "b", "on", None)], S)
    sales = spark.createDataFrame([(10, "s", "on", 1), (11, "t", "on", 2)], S)
    lines = spark.createDataFrame([(100, "l", "on", 10), (101, "m", "on", 11)], S)
    kept_staff, (kept_sales, kept_lines) = tables.delete_cascade(
        staff, spark.createDataFrame([(1,)], "id bigint"), [(sales, "parent", "id"), (lines, "parent", "id")])
    assert [r["id"] for r in rows(kept_staff)] == [2]
    assert [r["id"] for r in rows(kept_sales)] == [11]
    assert [r["id"] for r in rows(kept_lines)] == [101]


def test_insert_if_absent_any_key_and_batch_order(spark):
    target = spark.createDataFrame([("a@x", "111")], "email string, phone string")
    new = spark.createDataFrame([("a@x", "222", 1), ("b@x", "333", 2), ("c@x", "333", 3), ("d@x", None, 4)],
                                "email string, phone string, n int")
    added, rejected = tables.insert_if_absent(target, new, ["email", "phone"], ["n"])
    assert sorted(r["email"] for r in rows(added)) == ["b@x", "d@x"]
    assert sorted(r["email"] for r in rows(rejected)) == ["a@x", "c@x"]
