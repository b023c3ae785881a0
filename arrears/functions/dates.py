"""Calendar helpers for a month-end panel.

Snapshots are month-ends, so month arithmetic must map a month-end to a
month-end: the month before 2023-06-30 is 2023-05-31, and three months
before it is 2023-03-31 (not 2023-03-30). ``shift`` does that, and
``month_index`` turns a date into a dense integer so that window frames and
"previous calendar month" checks become integer comparisons.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | _dt.date) -> _dt.date:
    """Parse an ISO date string (or pass a date through)."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def month_end(value: str | _dt.date) -> _dt.date:
    """The last day of the month of ``value`` (driver-side, for parameters)."""
    d = as_date(value)
    nxt = _dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)
    return nxt - _dt.timedelta(days=1)


def require_month_end(value: str | _dt.date) -> _dt.date:
    """Reject an as-of date that is not a month-end."""
    d = as_date(value)
    if month_end(d) != d:
        raise ValueError(f"as-of date {d} is not a month-end")
    return d


def shift_date(value: str | _dt.date, months: int) -> _dt.date:
    """Driver-side month-end shift: the month-end ``months`` months away."""
    d = as_date(value)
    idx = d.year * 12 + (d.month - 1) + months
    return month_end(_dt.date(idx // 12, idx % 12 + 1, 1))


def month_ends(start: str | _dt.date, end: str | _dt.date) -> list[_dt.date]:
    """All month-ends from ``start`` to ``end`` inclusive (a parameter list)."""
    out, d = [], month_end(start)
    stop = as_date(end)
    while d <= stop:
        out.append(d)
        d = shift_date(d, 1)
    return out


def shift(c: Column | str, months: int | Column) -> Column:
    """Month-end ``months`` months from ``c``; month-ends stay month-ends."""
    return F.last_day(F.add_months(col_of(c), months))


def month_index(c: Column | str) -> Column:
    """Dense month number, ``year * 12 + month``; consecutive months differ by 1."""
    c = col_of(c)
    return F.year(c) * 12 + F.month(c)


def is_month_end(c: Column | str) -> Column:
    c = col_of(c)
    return c == F.last_day(c)


def months_between(a: Column | str, b: Column | str) -> Column:
    """Fractional months from ``b`` to ``a``.

    Whole when both dates share the day of month or are both month-ends,
    otherwise the day difference counts in 31sts of a month; not rounded.
    """
    return F.months_between(col_of(a), col_of(b), roundOff=False)


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp(value: str | _dt.datetime) -> Column:
    """A timestamp literal read as UTC, whatever the session time zone."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
