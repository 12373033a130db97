"""Shared fixtures: one local Spark session, DuckDB views over the test tables,
and an order-insensitive comparison of a Spark result with reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from tillhouse.session import build_session

SHOP_TABLES = ("categories", "admins", "products", "suppliers", "product_promos", "purchases",
               "expenses", "checkouts", "checkout_lines", "hold_carts", "cart_events",
               "form_posts", "promo_saves")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillhouse-tests-")
    session = build_session("tillhouse-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def folder():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def small_folder():
    return sf_dir("0.001")


@pytest.fixture(scope="session")
def odd_folder():
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(folder):
    return duck_for(folder)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.01"))) if v == v else "nan")
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple((k, _norm(x)) for k, x in v.items()))
    return ("v", v)


def rows_of_spark(df):
    names = df.columns
    return names, [tuple(_norm(r[c]) for c in names) for r in df.toArrow().to_pylist()]


def rows_of_sql(con, sql, names):
    tbl = con.sql(sql).to_arrow_table()
    got = tbl.column_names
    assert list(got) == list(names), f"columns {got} != {names}"
    return [tuple(_norm(r[c]) for c in names) for r in tbl.to_pylist()]


def assert_matches_sql(df, con, sql, ordered: bool = False):
    names, mine = rows_of_spark(df)
    theirs = rows_of_sql(con, sql, names)
    assert len(mine) == len(theirs), f"{len(mine)} rows != {len(theirs)} from SQL"
    if not ordered:
        mine, theirs = sorted(mine, key=repr), sorted(theirs, key=repr)
    for a, b in zip(mine, theirs):
        assert a == b, f"\nspark: {a}\nsql:   {b}"


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]
