"""Time buckets on wall-clock timestamps, whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.functions.time_bucket import bucket_start, time_bucket


def buckets(spark, values, width, origin=dt.datetime(2000, 1, 3)):
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
    return [r[0] for r in df.select(time_bucket("ts", width, origin)).collect()]


def test_day_edges(spark):
    got = buckets(spark, [dt.datetime(2023, 1, 1, 23, 59, 59, 999999), dt.datetime(2023, 1, 2), None], "1 day")
    assert got == [dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2), None]


def test_session_zone_does_not_shift(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        t = dt.datetime(2023, 3, 12, 2, 30)
        df = spark.createDataFrame([(t,)], "ts timestamp_ntz")
        row = df.select("ts", time_bucket("ts", "1 day").alias("b"), time_bucket("ts", "15 minutes").alias("q")).first()
        assert row["ts"] == t and row["b"] == dt.datetime(2023, 3, 12) and row["q"] == t
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_weeks_start_on_monday_and_floor_before_origin(spark):
    got = buckets(spark, [dt.datetime(2023, 3, 5, 23, 59, 59, 999999), dt.datetime(2023, 3, 6),
                          dt.datetime(1999, 12, 31, 12)], "7 days")
    assert got == [dt.datetime(2023, 2, 27), dt.datetime(2023, 3, 6), dt.datetime(1999, 12, 27)]


def test_quarter_hours_floor_microseconds(spark):
    got = buckets(spark, [dt.datetime(2023, 1, 1, 10, 14, 59, 999999), dt.datetime(2023, 1, 1, 10, 15)], "15 minutes")
    assert got == [dt.datetime(2023, 1, 1, 10, 0), dt.datetime(2023, 1, 1, 10, 15)]


stamps = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2045, 1, 1))


@settings(max_examples=10, deadline=None)
@given(st.lists(stamps, min_size=1, max_size=20),
       st.sampled_from(["1 day", "7 days", "15 minutes", "1 hour", "90 minutes", "3 days"]),
       st.sampled_from([dt.datetime(2000, 1, 3), dt.datetime(2000, 1, 3, 7, 30)]),
       st.sampled_from(["UTC", "America/New_York", "Asia/Kolkata"]))
def test_matches_python_arithmetic(spark, values, width, origin, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert buckets(spark, values, width, origin) == [bucket_start(v, width, origin) for v in values]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_bad_width():
    with pytest.raises(ValueError):
        time_bucket("ts", "1 month")
