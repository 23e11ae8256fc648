"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_micros(day: _dt.date | _dt.datetime) -> int:
    if not isinstance(day, _dt.datetime):
        day = _dt.datetime(day.year, day.month, day.day)
    if day.tzinfo is None:
        day = day.replace(tzinfo=_dt.timezone.utc)
    return int(day.timestamp() * 1_000_000)


def before(ts, cutoff) -> Column:
    """True when the timestamp lies before ``cutoff`` (a UTC date or datetime)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(ts) < F.lit(utc_micros(cutoff))


def micros_to_ts(c) -> Column:
    return F.timestamp_micros(c)
