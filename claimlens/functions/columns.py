"""Scalar column builders.

All of them are compositions of Spark built-ins, so they stay inside
whole-stage code generation and push through the optimizer like any other
expression.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Sunday, used as the origin when counting Sunday-start calendar weeks.
_SUNDAY_ORIGIN = "1970-01-04"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp without time zone, built from its text so that neither the
    Python process's nor the session's time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def code(c: str | Column) -> Column:
    """Normalised code: trimmed and upper-cased, NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def is_current(flag: str | Column = "current_flag") -> Column:
    """True for the present version of a row (``Y`` in any case, blanks ignored)."""
    return code(flag) == F.lit("Y")


def starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    """NULL-safe OR of ``startswith`` over literal prefixes."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.coalesce(_col(c).startswith(p), F.lit(False))
    return cond


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar dates crossed from ``start`` to ``end`` (time of day ignored)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def sunday_weeks(d: str | Column) -> Column:
    """Index of the Sunday-start calendar week containing ``d``."""
    return F.floor(F.datediff(F.to_date(_col(d)), F.lit(_SUNDAY_ORIGIN).cast("date")) / 7).cast("int")


def working_days(start: str | Column, end: str | Column) -> Column:
    """Days less two per week boundary crossed, less one if the start is a
    Sunday, plus one if the end is.  No holiday calendar."""
    s, e = _col(start), _col(end)
    sunday = F.lit(1)
    return (
        calendar_days(s, e)
        - 2 * (sunday_weeks(e) - sunday_weeks(s))
        - F.when(F.dayofweek(s) == sunday, 1).otherwise(0)
        + F.when(F.dayofweek(e) == sunday, 1).otherwise(0)
    )


def elapsed_years(start: str | Column, end: str | Column) -> Column:
    """Whole years elapsed: a birthday not yet reached in ``end``'s year does not count."""
    s, e = F.to_date(_col(start)), F.to_date(_col(end))
    not_reached = (F.month(e) < F.month(s)) | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return (F.year(e) - F.year(s) - F.when(not_reached, 1).otherwise(0)).cast("int")


def date_gap(start: str | Column, end: str | Column, unit: str, elapsed: bool = False) -> Column:
    """Gap from ``start`` to ``end`` in units of day, week, month or year.

    Counts how many units begin in between, whatever the time of day (weeks begin
    on Sunday). With ``elapsed``, only whole units of time that have passed
    count: 23:00 to 01:00 is one calendar day, but none has passed.
    """
    s, e = _col(start), _col(end)
    if elapsed:
        return F.timestamp_diff(unit.upper(), s, e).cast("int")
    months = lambda c: F.year(c) * 12 + F.month(c)
    gaps = {
        "day": lambda: calendar_days(s, e),
        "week": lambda: sunday_weeks(e) - sunday_weeks(s),
        "month": lambda: months(e) - months(s),
        "year": lambda: F.year(e) - F.year(s),
    }
    return gaps[unit]()


def minute_of_day(ts: str | Column) -> Column:
    return F.hour(_col(ts)) * 60 + F.minute(_col(ts))


def joined_text(parts: Iterable[str | Column], sep: str = " ", strict: bool = True) -> Column:
    """Join name or address parts.

    Strict: NULL when any part is NULL.  Lenient: a NULL part counts as empty
    and its separator is kept (unlike ``concat_ws``, which drops it).
    """
    cols = [_col(p) for p in parts]
    if not strict:
        cols = [F.coalesce(c, F.lit("")) for c in cols]
    out: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            out.append(F.lit(sep))
        out.append(c)
    return F.concat(*out)
