"""Event-time parsing and calendar parts.

Transaction start times arrive as text in three accepted forms:

* ``YYYY-MM-DDTHH:MM:SSZ``
* ``YYYY-MM-DD HH:MM:SS``
* ``YYYY-MM-DD`` (midnight)

All three are read as UTC. Anything else, including impossible dates, gives
NULL instead of an error. The calendar parts (hour, day, month, year, weekday)
are UTC parts whatever the session time zone is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three accepted layouts, up to the very end (``$`` would let a line end follow).
_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z| [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def event_time(text) -> Column:
    """The UTC instant written in ``text``, or NULL when it does not parse."""
    text = F.col(text) if isinstance(text, str) else text
    # A date alone is filled up to midnight.
    full = F.concat(F.rpad(F.substring(text, 1, 19), 19, " 00:00:00"), F.lit("Z"))
    return F.when(text.rlike(_TIME_PATTERN), full).try_cast("timestamp")


def event_parts(text) -> dict[str, Column]:
    """UTC timestamp and calendar parts of ``text``: keys ts, date, year, month, day, hour.

    Every part parses the text once. To use one several times, add it as a column first, so that a row is not parsed
    again at each use.
    """
    ts = event_time(text)
    date = timestamp_utc_date(ts)
    return {
        "ts": ts, "date": date, "year": F.year(date), "month": F.month(date), "day": F.day(date),
        "hour": F.floor(F.pmod(F.unix_seconds(ts), F.lit(86_400)) / 3600).cast("int"),
    }


def utc_hour(text) -> Column:
    return event_parts(text)["hour"]


def utc_date(text) -> Column:
    return event_parts(text)["date"]


def utc_instant(value: _dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock ``value``, independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def timestamp_utc_date(ts) -> Column:
    """UTC calendar date of a timestamp column, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def whole_days_between(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def plus_one_day(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(86_400_000_000))


# Named parts of the day by UTC hour: night 0-5, morning 6-9, business 10-17,
# evening 18-20, late 21-23.
HOUR_BANDS = [("night", 0, 5), ("morning", 6, 9), ("business", 10, 17), ("evening", 18, 20), ("late", 21, 23)]


def hour_band(hour: Column) -> Column:
    expr = None
    for name, lo, hi in HOUR_BANDS:
        cond = (hour >= lo) & (hour <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def daypart_label(hour: Column) -> Column:
    """Daypart label written as the hour range, such as '00-05'."""
    expr = None
    for _, lo, hi in HOUR_BANDS:
        cond = (hour >= lo) & (hour <= hi)
        label = F.lit(f"{lo:02d}-{hi:02d}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def is_off_hour(hour: Column, start: int = 6, end: int = 20) -> Column:
    """Outside normal hours: before ``start`` or at/after ``end``."""
    return (hour < start) | (hour >= end)
