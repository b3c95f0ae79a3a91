"""Latest version per key, upserts by external ID, backfills and the daily extract."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.jobs import crm
from farebox.jobs.inputs import labelled_trips, read
from farebox.operators.latest import latest_per_key
from farebox.plans import exports
from farebox.session import new_run
from tests.bags import bag

TARGET = ("trip_ref bigint, vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "pickup_day date, pulocationid int, dolocationid int, passenger_count int, trip_distance double, "
          "payment_type int, fare_amount decimal(12,2), total_amount decimal(12,2), note string, synced_at timestamp_ntz")
DELTA = TARGET.replace(", synced_at timestamp_ntz", "").replace("trip_ref bigint,", "trip_ref bigint, exported_at timestamp_ntz,")
D1, D2 = dt.date(2022, 6, 1), dt.date(2022, 6, 2)
T = dt.datetime(2022, 6, 1, 9)


# Made-up CRM records and export deltas for the test.
def target_row(ref, day, fare, synced):
    return (ref, 1, T, T, day, 161, 48, 1, 2.0, 1, Decimal(fare), Decimal(fare), None, synced)


def delta_row(ref, exported, day, fare, note=None):
    return (ref, exported, 1, T, T, day, 161, 48, 1, 2.0, 1, Decimal(fare), Decimal(fare), note)


def test_latest_is_order_free_and_whole(spark):
    rows = [delta_row(1, T, D1, "5.00"), delta_row(1, T + dt.timedelta(hours=1), D1, "6.00"),
            delta_row(1, T + dt.timedelta(hours=1), D1, "6.00"),
            delta_row(2, T, D1, "1.00", "a"), delta_row(2, T, D1, "1.00", "b")]
    a = latest_per_key(spark.createDataFrame(rows, DELTA), "trip_ref", "exported_at").collect()
    b = latest_per_key(spark.createDataFrame(rows[::-1], DELTA).repartition(3), "trip_ref", "exported_at").collect()
    assert bag(a) == bag(b) and len(a) == 2
    by_ref = {r["trip_ref"]: r for r in a}
    assert by_ref[1]["fare_amount"] == Decimal("6.00")
    assert tuple(by_ref[2]) in {tuple(spark.createDataFrame([r], DELTA).first()) for r in rows[3:]}


def test_upsert_laws(spark):
    run = new_run(spark, "upsert_test")
    table = run.table("crm")
    target = [target_row(1, D1, "10.00", T + dt.timedelta(days=9)), target_row(2, D1, "20.00", T),
              target_row(3, D2, "30.00", T)]
    exports.create_target(spark, spark.createDataFrame(target, TARGET), table)
    later = T + dt.timedelta(days=1)
    delta = spark.createDataFrame([delta_row(1, later, D1, "11.00"), delta_row(1, T, D1, "9.00"),
                                   delta_row(2, later, D2, "21.00"),  # moves to another day's partition
                                   delta_row(4, later, D2, "40.00"), delta_row(4, later, D2, "40.00")], DELTA)
    exports.upsert_table(spark, table, delta)
    once = bag(exports.read_target(spark, table, crm.CRM_COLUMNS).collect())
    exports.upsert_table(spark, table, delta)
    got = exports.read_target(spark, table, crm.CRM_COLUMNS).collect()
    assert bag(got) == once
    by_ref = {r["trip_ref"]: r for r in got}
    assert len(got) == len(by_ref) == 4
    assert by_ref[1]["fare_amount"] == Decimal("11.00") and by_ref[1]["synced_at"] == later
    assert by_ref[2]["pickup_day"] == D2 and by_ref[3]["fare_amount"] == Decimal("30.00")
    assert by_ref[4]["synced_at"] == later


@pytest.mark.parametrize("job,ref_in_range", [(crm.crm_upsert_by_ref, None), (crm.crm_backfill_range, True)])
def test_jobs_leave_no_duplicate_refs(spark, sf_dir, job, ref_in_range):
    out = job(spark, sf_dir)
    refs = [r[0] for r in out.select("trip_ref").collect()]
    assert len(refs) == len(set(refs))
    target = read(spark, sf_dir, "crm_trips")
    assert set(refs) >= {r[0] for r in target.select("trip_ref").collect()}


def test_backfill_leaves_refs_outside_the_range(spark, sf_dir):
    out = {r["trip_ref"]: r for r in crm.crm_backfill_range(spark, sf_dir).collect()}
    deltas = read(spark, sf_dir, "trip_exports")
    inside = {r[0] for r in deltas.where(F.col("pickup_day").between(dt.date(2022, 6, 1), dt.date(2022, 6, 30)))
              .select("trip_ref").collect()}
    for r in read(spark, sf_dir, "crm_trips").collect():
        if r["trip_ref"] not in inside:
            assert tuple(out[r["trip_ref"]]) == tuple(r[c] for c in crm.CRM_COLUMNS)


def test_daily_extract_rewrites_only_its_day(spark, small_dir):
    run = new_run(spark, "extract_test")
    out = run.table("export")
    trips = labelled_trips(spark, small_dir)
    d1, d2 = dt.date(2023, 3, 15), dt.date(2023, 3, 16)
    first = exports.daily_extract(spark, trips, d1, out).count()
    second = exports.daily_extract(spark, trips, d2, out).count()
    assert exports.daily_extract(spark, trips, d1, out).count() == first
    assert spark.table(out).count() == first + second
    exports.daily_extract(spark, trips.limit(0), d1, out)
    assert spark.table(out).count() == second


def test_a_record_leaves_the_null_day_partition(spark):
    run = new_run(spark, "upsert_null")
    table = run.table("crm")
    exports.create_target(spark, spark.createDataFrame([target_row(7, None, "1.00", T), target_row(8, D1, "2.00", T)],
                                                       TARGET), table)
    later = T + dt.timedelta(days=1)
    exports.upsert_table(spark, table, spark.createDataFrame([delta_row(7, later, D2, "3.00")], DELTA))
    got = {r["trip_ref"]: r for r in exports.read_target(spark, table, crm.CRM_COLUMNS).collect()}
    assert len(got) == 2 and got[7]["pickup_day"] == D2 and got[7]["fare_amount"] == Decimal("3.00")


def test_overwrite_refuses_a_table_without_the_option(spark):
    from farebox.tables.catalog import overwrite_partitions

    run = new_run(spark, "plain_table")
    name = run.table("plain")
    spark.sql(f"CREATE TABLE {name} (a int, p string) USING parquet PARTITIONED BY (p)")
    with pytest.raises(ValueError):
        overwrite_partitions(spark.createDataFrame([(1, "x")], "a int, p string"), name)


def test_daily_extract_ignores_the_session_zone(spark, small_dir):
    trips = labelled_trips(spark, small_dir)
    day = dt.date(2023, 3, 12)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = exports.daily_extract(spark, trips, day, new_run(spark, "extract_tz").table("export")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = [r for r in trips.collect() if r["tpep_pickup_datetime"] is not None
                and r["tpep_pickup_datetime"].date() == day]
    assert bag([tuple(r)[:-1] for r in got]) == bag(expected) and expected
