"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, dash, two digits, dash, two digits, and nothing else (\z also refuses a final newline).
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Text to date when it is a real calendar day written exactly ``YYYY-MM-DD``; anything else is NULL.

    ``try_to_date`` refuses impossible days such as 2019-02-30, and the pattern refuses padded or other layouts.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_malformed_date(c) -> Column:
    """True for non-NULL text that :func:`iso_date` cannot read."""
    c = _col(c)
    return c.isNotNull() & iso_date(c).isNull()


def parse_date(c, strict: bool = True) -> Column:
    """Text to date. ``strict`` raises on bad text (ANSI ``to_date``); otherwise bad text becomes NULL."""
    c = _col(c)
    return F.to_date(c, "yyyy-MM-dd") if strict else iso_date(c)


def date_or_default(c, default: str = "1970-01-01") -> Column:
    """Parse a date; missing or unreadable text becomes ``default``."""
    return F.coalesce(iso_date(c), F.lit(default).cast("date"))


def month_end(c) -> Column:
    return F.last_day(_col(c))


def period_start(c, grain: str) -> Column:
    """First day of the week (Monday), month, quarter or year holding the date."""
    units = {"week": "week", "month": "month", "quarter": "quarter", "year": "year"}
    if grain not in units:
        raise ValueError(f"unknown grain {grain!r}")
    return F.date_trunc(units[grain], _col(c).cast("timestamp_ntz")).cast("date")


def shift_hours(c, hours: int) -> Column:
    """Move a timestamp back by ``hours`` hours."""
    return _col(c) - F.make_dt_interval(F.lit(0), F.lit(hours))


def day_bounds(start: str | dt.date, end: str | dt.date) -> tuple[Column, Column]:
    """Half-open bounds covering the whole of both days: [start 00:00, the midnight that ends ``end``)."""
    lo = F.lit(str(start)).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz")
    return lo, hi
