"""Field rules for raw form posts, as Spark columns and as DuckDB SQL text.

A post body is JSON text whose values are strings exactly as typed.  Each rule
checks one field and yields at most one code: ``F_required`` when the field is
missing or the empty string (blank is not empty), else ``F_invalid`` or a
named code such as ``F_too_long``.  Nothing is trimmed.

The same rule table renders to Spark columns (used by the jobs) and to DuckDB
SQL (used to check the jobs), so the two cannot drift apart in what they list.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import is_object

# Text shapes, anchored at both ends (\z: a trailing newline does not pass).
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
INTEGER = r"[+-]?(0|[1-9][0-9]*)"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
PHONE = r"\+?[0-9]{10,15}"
EMAIL = (r"[^@\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+@"
         r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
BARELY_ABOVE_ONE = r"\+?0*1\.[0-9]*[1-9][0-9]*"
"""Decimals between 1 and 2, whose distance from 1 may be too small for a decimal column."""


@dataclass(frozen=True)
class Rule:
    """One field check. ``kind`` is one of the checks in ``_spark_ok``/``_sql_ok``."""
    name: str
    kind: str
    args: tuple = dc_field(default_factory=tuple)


def _full(col: Column, pattern: str) -> Column:
    return col.rlike(f"^(?:{pattern})\\z")


def _negative(col: Column) -> Column:
    return col.startswith("-")


def spark_code(rule: Rule, value: Column) -> Column:
    """The code a field value earns under ``rule``, or NULL when it passes."""
    missing = value.isNull() | (value == "")
    f = rule.name
    k = rule.kind
    a = rule.args
    if k == "present":
        return F.when(missing, f"{f}_required")
    if k in ("max_len", "min_len", "len_between"):
        n = F.length(value)
        lo = a[0] if k in ("min_len", "len_between") else None
        hi = a[-1] if k in ("max_len", "len_between") else None
        chain = F.when(missing, f"{f}_required")
        if lo is not None:
            chain = chain.when(n < lo, f"{f}_too_short")
        if hi is not None:
            chain = chain.when(n > hi, f"{f}_too_long")
        return chain
    ok = _spark_ok(k, a, value)
    return F.when(missing, f"{f}_required").when(~F.coalesce(ok, F.lit(False)), f"{f}_invalid")


def _spark_ok(kind: str, args: tuple, v: Column) -> Column:
    if kind == "number_positive":
        # positive: no minus sign and a non-zero digit before any exponent
        return (_full(v, NUMBER) & ~_negative(v)
                & F.regexp_replace(v, "[eE].*$", "").rlike("[1-9]"))
    if kind == "number_above":
        exact = v.try_cast("decimal(38,18)")
        approx = v.try_cast("double")
        above = F.coalesce(exact > F.lit(args[0]), approx > F.lit(float(args[0])))
        return _full(v, NUMBER) & (above | (_full(v, BARELY_ABOVE_ONE) if args[0] == 1 else F.lit(False)))
    if kind == "int_min":
        if args[0] == 0:
            return _full(v, INTEGER) & ~(_negative(v) & (v != "-0"))
        if args[0] != 1:
            raise ValueError("integer minimums other than 0 and 1 are not used")
        return _full(v, INTEGER) & ~_negative(v) & v.rlike("[1-9]")
    if kind == "enum":
        return v.isin(*args)
    if kind == "iso_date":
        return _full(v, ISO_DATE) & iso_moment(v).isNotNull()
    if kind == "phone":
        return _full(v, PHONE)
    if kind == "short_phone":
        return _full(v, PHONE) & (F.length(v) <= 15)
    if kind == "email":
        return _full(v, EMAIL)
    raise ValueError(kind)


def integer_of(text: Column) -> Column:
    """The integer a text spells (optional sign, ASCII digits, leading zeros allowed), else NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def iso_moment(v: Column) -> Column:
    """The wall-clock moment of an ISO date text (midnight when only a date), else NULL."""
    return F.regexp_replace(v, "T", " ").try_cast("timestamp_ntz")


def spark_errors(body: Column, rules: list[Rule], extra: list[Column] | None = None) -> Column:
    """Ordered error codes of a body: ['malformed_body'] unless it is a JSON object."""
    codes = [spark_code(r, F.get_json_object(body, f"$.{r.name}")) for r in rules]
    codes += extra or []
    return F.when(is_object(body), F.array_compact(F.array(*codes)) if codes else F.array().cast("array<string>")) \
        .otherwise(F.array(F.lit("malformed_body")))


# DuckDB rendering, for checking the jobs.

def _sql_full(v: str, pattern: str) -> str:
    return f"regexp_full_match({v}, '{pattern}')"


def sql_field(name: str, body: str = "body") -> str:
    return f"json_extract_string({body}, '$.{name}')"


def sql_code(rule: Rule) -> str:
    v = sql_field(rule.name)
    f, k, a = rule.name, rule.kind, rule.args
    missing = f"({v} IS NULL OR {v} = '')"
    if k == "present":
        return f"CASE WHEN {missing} THEN '{f}_required' END"
    if k in ("max_len", "min_len", "len_between"):
        parts = [f"WHEN {missing} THEN '{f}_required'"]
        if k in ("min_len", "len_between"):
            parts.append(f"WHEN length({v}) < {a[0]} THEN '{f}_too_short'")
        if k in ("max_len", "len_between"):
            parts.append(f"WHEN length({v}) > {a[-1]} THEN '{f}_too_long'")
        return "CASE " + " ".join(parts) + " END"
    return (f"CASE WHEN {missing} THEN '{f}_required' "
            f"WHEN NOT COALESCE({_sql_ok(k, a, v)}, false) THEN '{f}_invalid' END")


def _sql_ok(kind: str, args: tuple, v: str) -> str:
    if kind == "number_positive":
        return (f"({_sql_full(v, NUMBER)} AND NOT starts_with({v}, '-') "
                f"AND regexp_matches(regexp_replace({v}, '[eE].*$', ''), '[1-9]'))")
    if kind == "number_above":
        barely = f" OR {_sql_full(v, BARELY_ABOVE_ONE)}" if args[0] == 1 else ""
        return (f"({_sql_full(v, NUMBER)} AND (COALESCE(TRY_CAST({v} AS DECIMAL(38,18)) > {args[0]}, "
                f"TRY_CAST({v} AS DOUBLE) > {args[0]}){barely}))")
    if kind == "int_min":
        if args[0] == 0:
            return f"({_sql_full(v, INTEGER)} AND NOT (starts_with({v}, '-') AND {v} <> '-0'))"
        return f"({_sql_full(v, INTEGER)} AND NOT starts_with({v}, '-') AND regexp_matches({v}, '[1-9]'))"
    if kind == "enum":
        vals = ", ".join(f"'{x}'" for x in args)
        return f"({v} IN ({vals}))"
    if kind == "iso_date":
        return f"({_sql_full(v, ISO_DATE)} AND TRY_CAST(replace({v}, 'T', ' ') AS TIMESTAMP) IS NOT NULL)"
    if kind == "phone":
        return f"({_sql_full(v, PHONE)})"
    if kind == "short_phone":
        return f"({_sql_full(v, PHONE)} AND length({v}) <= 15)"
    if kind == "email":
        return f"({_sql_full(v, EMAIL)})"
    raise ValueError(kind)


def sql_errors(rules: list[Rule], extra: list[str] | None = None, body: str = "body") -> str:
    codes = [sql_code(r) for r in rules] + (extra or [])
    inner = f"list_filter([{', '.join(codes)}], lambda x: x IS NOT NULL)" if codes else "[]::VARCHAR[]"
    return (f"CASE WHEN json_valid({body}) AND json_type({body}::JSON) = 'OBJECT' "
            f"THEN {inner} ELSE ['malformed_body'] END")
