"""Time buckets on wall-clock timestamps.

``time_bucket`` floors a ``timestamp_ntz`` to the start of its fixed-width period,
counting periods from an origin (Monday 2000-01-03 by default, so weeks start on
Monday).  Everything is computed on wall-clock fields, so the session time zone
never shifts a bucket, and earlier times floor to earlier periods.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ORIGIN = dt.datetime(2000, 1, 3)
_DAY = dt.timedelta(days=1)
_UNITS = {
    "microsecond": dt.timedelta(microseconds=1),
    "millisecond": dt.timedelta(milliseconds=1),
    "second": dt.timedelta(seconds=1),
    "minute": dt.timedelta(minutes=1),
    "hour": dt.timedelta(hours=1),
    "day": _DAY,
    "week": dt.timedelta(weeks=1),
}


def parse_width(width: str | dt.timedelta) -> dt.timedelta:
    """Accept a ``timedelta`` or a width such as ``'1 day'``, ``'15 minutes'``."""
    if isinstance(width, dt.timedelta):
        w = width
    else:
        m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", width.lower())
        if not m or m.group(2) not in _UNITS:
            raise ValueError(f"unsupported bucket width: {width!r}")
        w = int(m.group(1)) * _UNITS[m.group(2)]
    if w <= dt.timedelta(0):
        raise ValueError("bucket width must be positive")
    return w


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a naive wall-clock time.

    ``lit(datetime)`` makes a zoned timestamp, and casting it to
    ``timestamp_ntz`` shifts it by the session time zone; going through its
    text keeps the wall-clock fields as they are.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def time_bucket(ts: Column | str, width: str | dt.timedelta = "1 day", origin: dt.datetime = DEFAULT_ORIGIN) -> Column:
    """Start of the ``width`` period holding ``ts``, as ``timestamp_ntz``.

    Whole-day widths with a midnight origin use date arithmetic; widths that
    divide a day use the time of day; any other width falls back to interval
    arithmetic in exact microseconds.  All three stay inside generated code.
    """
    t = _col(ts)
    w = parse_width(width)
    midnight_origin = origin.time() == dt.time(0)
    if w % _DAY == dt.timedelta(0) and midnight_origin:
        days = w // _DAY
        day = F.to_date(t)
        if days == 1:
            start = day
        else:
            offset = F.pmod(F.datediff(day, F.lit(origin.date())), F.lit(days))
            start = F.date_sub(day, offset)
        return start.cast("timestamp_ntz")
    if _DAY % w == dt.timedelta(0) and midnight_origin and w % dt.timedelta(seconds=1) == dt.timedelta(0):
        step = int(w.total_seconds())
        sod = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
        floored = sod - F.pmod(sod, F.lit(step))
        return F.to_date(t).cast("timestamp_ntz") + F.make_dt_interval(secs=floored.cast("decimal(18,6)"))
    # General case: exact seconds since the origin as a decimal, then floor.
    origin_lit = wall_clock(origin)
    secs = (t - origin_lit).cast("decimal(24,6)")
    width_secs = F.lit(w.total_seconds()).cast("decimal(24,6)")
    return t - F.make_dt_interval(secs=F.pmod(secs, width_secs).cast("decimal(18,6)"))


def bucket_start(value: dt.datetime, width: str | dt.timedelta = "1 day", origin: dt.datetime = DEFAULT_ORIGIN) -> dt.datetime:
    """Python twin of ``time_bucket`` for one literal, used to prune partitions."""
    w = parse_width(width)
    return value - ((value - origin) % w)


def to_utc_instant(ts: Column | str) -> Column:
    """Read a wall-clock ``timestamp_ntz`` as the same fields in UTC.

    Event-time operators such as watermarks need a zoned timestamp; reading the
    fields in UTC keeps the ordering of wall-clock times, whatever the session
    time zone.
    """
    t = _col(ts)
    return F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
        F.date_part(F.lit("SECOND"), t), F.lit("UTC"),
    )


def utc_instant_to_wall_day(ts: Column | str) -> Column:
    """The UTC calendar day of a zoned timestamp, as midnight ``timestamp_ntz``."""
    days = F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int")
    return F.date_from_unix_date(days).cast("timestamp_ntz")
