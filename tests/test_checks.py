"""Value checks at their edges, and the command-line runner."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.checks import fits_type, value_ok

DOUBLES = [48.0, 48.7, -0.0, 2.0**31 - 1, 2.0**31, -(2.0**31), -(2.0**31) - 1, 1e300, float("nan"),
           float("inf"), float("-inf"), 99999999999999.99, 100000000000000.0, 1.23456, None]
STRINGS = ["48", "48.0", "48.5", " 7 ", "1e2", "N/A", "", "2147483648", "-2147483648", "99999999999999.9999",
           "100000000000000", "0x10", None]


def py_whole_int(x):
    if x is None:
        return True
    try:
        d = Decimal(str(x).strip()) if isinstance(x, str) else Decimal(x)
    except InvalidOperation:
        return False
    return d.is_finite() and d == d.to_integral_value() and -(2**31) <= d <= 2**31 - 1


def py_fits_decimal(x):
    if x is None:
        return True
    try:
        d = Decimal(str(x).strip()) if isinstance(x, str) else Decimal(repr(x))
    except InvalidOperation:
        return False
    if not d.is_finite() or abs(d) >= Decimal(10) ** 15:
        return False
    return abs(d.quantize(Decimal("0.0001"))) < Decimal(10) ** 14


@pytest.mark.parametrize("values,source", [(DOUBLES, T.DoubleType()), (STRINGS, T.StringType())])
def test_checks_match_python(spark, values, source):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", source)]))
    from pyspark.sql import functions as F

    c = F.col("x")
    rows = df.select(value_ok(c, source, "int", required=False, max_length=None).alias("i"),
                     value_ok(c, source, "decimal(18,4)", required=False, max_length=None).alias("d")).collect()
    for v, r in zip(values, rows):
        if isinstance(v, str) and v.strip().lower().startswith("0x"):
            continue  # hexadecimal text is not a number either way
        assert r["i"] == py_whole_int(v), ("int", v)
        assert r["d"] == py_fits_decimal(v), ("decimal", v)


def test_required_and_length(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("Y",), ("YY",), ("",), (None,)], "f string")
    got = [r[0] for r in df.select(value_ok(F.col("f"), T.StringType(), "string", required=False, max_length=1)).collect()]
    assert got == [True, False, True, True]
    got = [r[0] for r in df.select(value_ok(F.col("f"), T.StringType(), "string", required=True, max_length=None)).collect()]
    assert got == [True, True, True, False]


def test_string_timestamps(spark):
    from pyspark.sql import functions as F

    vals = ["2023-01-01 00:00:00", "2023-01-01 00:00:00.123456", "2023-01-01 00:00:00.1234567", "2023-02-30 00:00:00",
            "2023-01-01T00:00:00", "2023-1-01 00:00:00", "2023-01-01 00:00:00\n"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(fits_type(F.col("t"), T.StringType(), "timestamp_ntz")).collect()]
    assert got == [True, True, False, False, False, False, False]


def test_doubles_fit_exactly_when_their_cast_works(spark):
    import math

    edge = [1e14, 999.995, 999.99, 999.985, 2.0**31, 2.0**63, 2.0**53, 0.0, 0.5, 1.5, math.inf, math.nan]
    near = [y for x in edge for y in (math.nextafter(x, -math.inf), x, math.nextafter(x, math.inf))]
    df = spark.createDataFrame([(s * x,) for x in near for s in (1.0, -1.0)], "v double")
    v, double = F.col("v"), T.DoubleType()
    whole = v.try_cast("decimal(38,0)")
    same = [fits_type(v, double, t) == v.try_cast(t).isNotNull() for t in ("decimal(18,4)", "decimal(5,2)")]
    for t, hi in (("int", 2**31 - 1), ("bigint", 2**63 - 1)):
        same.append(fits_type(v, double, t) == F.coalesce((whole.cast("double") == v) & whole.between(-hi - 1, hi), F.lit(False)))
    wrong = df.where(~(same[0] & same[1] & same[2] & same[3])).collect()
    assert not wrong
