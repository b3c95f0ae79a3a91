"""Value checks against a declared type.

Each check returns a boolean column that is true when the value may be loaded
into its declared column: NULL passes unless the column is required.  The checks
look at the source value as it is, before any cast, so a file with drifting
physical types is checked the same way as a conforming one.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1), "smallint": (-(2**15), 2**15 - 1)}
_STRING_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _is_integral(t: T.DataType) -> bool:
    return isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def whole_in_range(c: Column, source: T.DataType, target: str) -> Column:
    """The value is a whole number inside the range of ``target`` (int, bigint)."""
    lo, hi = _INT_RANGE[target]
    if _is_integral(source):
        return c.between(lo, hi)
    if isinstance(source, T.StringType):
        d = c.try_cast("decimal(38,8)")
    elif isinstance(source, (T.DoubleType, T.FloatType)):
        return (F.rint(c) == c) & (c > float(lo - 1)) & (c < float(hi + 1))  # NaN is above every number
    else:
        # The value becomes the nearest whole decimal; it is whole if nothing was lost.
        d = c.try_cast("decimal(38,0)")
        return d.isNotNull() & (d.cast("double") == c) & d.between(lo, hi)
    return d.isNotNull() & (d == F.floor(d)) & d.between(lo, hi)


def _largest_double(target: str) -> float:
    """The largest double that still fits the decimal type once rounded to its scale."""
    precision, scale = (int(n) for n in target[len("decimal("):-1].split(","))
    over = Decimal(10) ** (precision - scale) - Decimal(5).scaleb(-scale - 1)
    fits = lambda x: Decimal(repr(x)) < over
    x = float(over)
    while not fits(x):
        x = math.nextafter(x, 0.0)
    while fits(math.nextafter(x, math.inf)):
        x = math.nextafter(x, math.inf)
    return x


def fits_type(c: Column, source: T.DataType, target: str) -> Column:
    """The non-NULL value can be cast to ``target`` without loss of range."""
    if target in _INT_RANGE:
        return whole_in_range(c, source, target)
    if target == "timestamp_ntz":
        if isinstance(source, T.StringType):
            return c.rlike(_STRING_TS) & c.try_cast("timestamp_ntz").isNotNull()
        return F.lit(True) if isinstance(source, (T.TimestampNTZType, T.TimestampType, T.DateType)) else F.lit(False)
    if target.startswith("decimal(") and isinstance(source, (T.DoubleType, T.FloatType)):
        return F.abs(c) <= _largest_double(target)  # a comparison costs far less than a cast
    if target.startswith("decimal"):
        return c.try_cast(target).isNotNull()
    if target == "string":
        return F.lit(True)
    return c.try_cast(target).isNotNull()


def value_ok(c: Column, source: T.DataType, target: str, *, required: bool, max_length: int | None) -> Column:
    """One column's rule: present if required, fits its type, within its length."""
    ok = c.isNull() | fits_type(c, source, target)
    if max_length is not None:
        ok = ok & (c.isNull() | (F.length(c) <= max_length))
    if required:
        ok = ok & c.isNotNull()
    return ok
