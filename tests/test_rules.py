"""The form text rules against a plain Python reading of them, over generated strings."""

import json
import random
import re
from datetime import datetime

from tillhouse.operators import quality

from tests.conftest import rows

ASCII_DIGITS = "0123456789"


def _number(s):
    m = re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s)
    return m is not None and all(c in ASCII_DIGITS + "+-.eE" for c in s)


def _positive(s):
    if not _number(s) or s.startswith("-"):
        return False
    mantissa = re.split("[eE]", s)[0]
    return any(c in "123456789" for c in mantissa)


def _int_min(s, low):
    if re.fullmatch(r"[+-]?(0|[1-9][0-9]*)", s) is None:
        return False
    return int(s) >= low


def _iso(s):
    for fmt in ("%Y-%m-%d", "%Y-%m-%dT%H:%M", "%Y-%m-%dT%H:%M:%S"):
        try:
            if datetime.strptime(s, fmt).strftime(fmt) == s:
                return True
        except ValueError:
            pass
    return False


def _expected_expense(body):
    errs = []
    for field, check in (("amount", _positive), ("reason", lambda s: True), ("spent_at", _iso)):
        v = body.get(field)
        if v is None or v == "":
            errs.append(f"{field}_required")
        elif not check(v):
            errs.append(f"{field}_invalid")
    return errs


def _expected_purchase(body):
    errs = []
    for field, check in (("product_id", lambda s: _int_min(s, 1)), ("supplyer_id", lambda s: _int_min(s, 1)),
                         ("carton", lambda s: _int_min(s, 1)),
                         ("unit_cost_price", lambda s: _number(s) and float(s) > 1)):
        v = body.get(field)
        if v is None or v == "":
            errs.append(f"{field}_required")
        elif not check(v):
            errs.append(f"{field}_invalid")
    return errs


PIECES = ["", " ", "0", "00", "1", "01", "-1", "+7", "12.50", "1,200.00", "NaN", "1e3", "2E-2", "-0",
          "1.", ".5", "abc", "１２", "9" * 25, "3.14", "0.00", "0e5", "2024-02-29", "2023-02-29",
          "2025-01-01T23:59", "2025-01-01T24:00", "2025-13-01", "2025-01-01T10:00:60", "2025-1-1",
          "2025-06-15T08:30:00", "1.0000001", "1.00"]


def _bodies(seed, fields, n=300):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        body = {}
        for f in fields:
            r = rng.random()
            if r < 0.1:
                continue
            body[f] = rng.choice(PIECES) if r < 0.8 else rng.choice(PIECES) + rng.choice(PIECES)
        out.append(body)
    return out


def _posts(spark, form, bodies):
    # made-up form posts for the test
    return spark.createDataFrame(
        [(i, form, 1, datetime(2025, 1, 1), json.dumps(b)) for i, b in enumerate(bodies)],
        "post_id bigint, form string, user_id bigint, posted_at timestamp_ntz, body string")


def test_expense_rules_agree_with_plain_reading(spark):
    bodies = _bodies(11, ["amount", "reason", "spent_at"])
    got = {r["post_id"]: r["errors"] for r in rows(quality.validate_expenses(_posts(spark, "expense", bodies)))}
    for i, b in enumerate(bodies):
        assert got[i] == _expected_expense(b), (b, got[i])


def test_purchase_rules_agree_with_plain_reading(spark):
    bodies = _bodies(12, ["product_id", "supplyer_id", "carton", "unit_cost_price"])
    got = {r["post_id"]: r["errors"] for r in rows(quality.validate_purchases(_posts(spark, "purchase", bodies)))}
    for i, b in enumerate(bodies):
        assert got[i] == _expected_purchase(b), (b, got[i])


def test_only_a_whole_json_object_counts(spark):
    # Bodies made up for this test.
    from tillhouse.functions.text import is_object
    bodies = {'{"a": "1"}': True, ' {"a": {"b": []}} ': True, "{}": True, '{"a": "1"} x': False, "{'a': '1'}": False,
              '{"a": "1"}]': False, '{"a": "1"}}': False, '{"a": "1"}] x [{}': False, '{"a": "1"}{}': False,
              '{"a": "1"},{}': False, "[]": False, '{"a"': False, "": False, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in rows.select("body", is_object("body").alias("ok")).collect()} == bodies
