"""Text rendering and parsing helpers: naira amounts, date labels, JSON fields, masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAIRA = "₦"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def naira(col: str | Column) -> Column:
    """'₦1,234.50' style text; negative amounts get a leading '-'."""
    c = _c(col)
    body = F.concat(F.lit(NAIRA), F.format_number(F.abs(c), 2))
    return F.when(c < 0, F.concat(F.lit("-"), body)).otherwise(body)


def day_label(col: str | Column) -> Column:
    """'Mar-02-2025': English short month, day and year joined by '-'."""
    return F.date_format(_c(col), "MMM-dd-yyyy")


def ordinal_day_label(col: str | Column) -> Column:
    """'1st-March-2025, 1:05 PM': ordinal day, full month, year and 12-hour time."""
    c = _c(col)
    d = F.dayofmonth(c)
    suffix = (F.when((d >= 11) & (d <= 13), "th")
              .when(d % 10 == 1, "st").when(d % 10 == 2, "nd").when(d % 10 == 3, "rd")
              .otherwise("th"))
    return F.concat(d.cast("string"), suffix, F.date_format(c, "-MMMM-yyyy, h:mm a"))


STRICT_JSON = {"allowSingleQuotes": "false"}


def is_object(col: str | Column) -> Column:
    """True when the whole text is one JSON object (not an array, a scalar, cut-off text or NULL).

    Spark's JSON functions stop after the first value, so text behind it shows only when the
    value is read inside an array and inside another object: no ending closes both.
    """
    text = _c(col)
    item = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    value = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", STRICT_JSON)
    return F.coalesce(F.json_object_keys(text).isNotNull() & (F.size(item) == 1) & value["v"].isNotNull(), F.lit(False))


def field(body: str | Column, name: str) -> Column:
    """The text of a top-level field of a JSON object body, exactly as typed.

    NULL when the field is missing, JSON null, or the body is not a JSON
    object; JSON numbers come back as their text.
    """
    return F.get_json_object(_c(body), f"$.{name}")


def mask_email(col: str | Column) -> Column:
    """First two characters of the local part, '***', its last three, '@', the domain.

    The local part is the text before the first '@'; an email without '@' gives
    NULL.  Short local parts are fully revealed, so this is not anonymisation.
    """
    c = _c(col)
    local = F.substring_index(c, "@", 1)
    at = F.instr(c, "@")
    domain = F.substr(c, at + 1)
    masked = F.concat(F.left(local, F.lit(2)), F.lit("***"), F.right(local, F.lit(3)),
                      F.lit("@"), domain)
    return F.when(at > 0, masked)
