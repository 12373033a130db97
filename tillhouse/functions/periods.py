"""Calendar periods and wall-clock literals.

Periods are whole calendar days, months or years containing a moment
``as_of``, as half-open ranges ``[start, end)``.  Filters are written as
``ts >= start AND ts < end`` on the raw column so that they reach the Parquet
scan as pushed range predicates.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("day", "month", "year")


def parse_moment(as_of: datetime | date | str) -> datetime:
    if isinstance(as_of, datetime):
        return as_of
    if isinstance(as_of, date):
        return datetime(as_of.year, as_of.month, as_of.day)
    return datetime.fromisoformat(str(as_of))


def period_range(as_of: datetime | str, period: str) -> tuple[datetime, datetime]:
    """``[start, end)`` of the calendar ``period`` containing ``as_of``."""
    moment = parse_moment(as_of)
    if period == "day":
        start = datetime(moment.year, moment.month, moment.day)
        return start, start + timedelta(days=1)
    if period == "month":
        start = datetime(moment.year, moment.month, 1)
        nxt = datetime(moment.year + (moment.month == 12), moment.month % 12 + 1, 1)
        return start, nxt
    if period == "year":
        return datetime(moment.year, 1, 1), datetime(moment.year + 1, 1, 1)
    raise ValueError(f"period must be one of {PERIODS}, not {period!r}")


def ntz(moment: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock moment."""
    text = parse_moment(moment).isoformat(sep=" ")
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def date_lit(day: date | str) -> Column:
    text = day.isoformat() if isinstance(day, date) else str(day)
    return F.expr(f"DATE '{text}'")


def in_period(col: str | Column, as_of: datetime | str, period: str) -> Column:
    """``col`` lies in the calendar ``period`` containing ``as_of``."""
    c = F.col(col) if isinstance(col, str) else col
    start, end = period_range(as_of, period)
    return (c >= ntz(start)) & (c < ntz(end))


def hour_bucket(col: str | Column) -> Column:
    """Hours since 1970-01-01 of a wall-clock time, computed without any time zone.

    Casting ``timestamp_ntz`` to a zoned timestamp would depend on the session
    zone and could reorder times around a daylight-saving change; this cannot.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long") * 24
            + F.hour(c))


def in_range(col: str | Column, start: datetime, end: datetime) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz(start)) & (c < ntz(end))


def wall_micros(col: str | Column) -> Column:
    """Microseconds from 1970-01-01 to a wall-clock time, computed without any time zone."""
    c = F.col(col) if isinstance(col, str) else col
    seconds = F.unix_date(F.to_date(c)).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def wall_time(micros: Column) -> Column:
    """The wall-clock time of :func:`wall_micros`."""
    seconds = (micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
