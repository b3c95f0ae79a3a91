"""Conforming drifting layouts and checking files whole."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from farebox.schema import TRIPS
from farebox.sources.trip_files import conform, conform_all, file_report, valid_files, valid_rows

T0 = dt.datetime(2023, 1, 5, 8, 0)
NEW = ("vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
       "passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string, "
       "pulocationid int, dolocationid int, payment_type bigint, fare_amount double, extra double, mta_tax double, "
       "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
       "congestion_surcharge double, airport_fee double, source_file string")
OLD = ("VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
       "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
       "PULocationID double, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
       "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
       "congestion_surcharge double, Airport_fee double, source_file string")


# Made-up trips for the test, one per layout; keyword overrides break one rule at a time.
def new_row(name, **kw):
    base = dict(vendorid=1, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=9),
                passenger_count=1.0, trip_distance=2.5, ratecodeid=1.0, store_and_fwd_flag="N", pulocationid=161,
                dolocationid=237, payment_type=1, fare_amount=12.5, extra=0.5, mta_tax=0.5, tip_amount=2.0,
                tolls_amount=0.0, improvement_surcharge=1.0, total_amount=16.5, congestion_surcharge=2.5,
                airport_fee=None, source_file=name)
    base.update(kw)
    return tuple(base.values())


def old_row(name, zone=48.0, **kw):
    base = dict(VendorID=2, tpep_pickup_datetime=T0, tpep_dropoff_datetime=None, passenger_count=3,
                trip_distance=1.25, RatecodeID=1, store_and_fwd_flag=None, PULocationID=zone, DOLocationID=12,
                payment_type=2, fare_amount=-7.0, extra=0.0, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0,
                improvement_surcharge=0.3, total_amount=-6.2, congestion_surcharge=None, Airport_fee=1.25,
                source_file=name)
    base.update(kw)
    return tuple(base.values())


def test_layouts_map_by_name_and_cast(spark):
    new = spark.createDataFrame([new_row("yellow_tripdata_2023-01.parquet")] * 2, NEW)
    old = spark.createDataFrame([old_row("yellow_tripdata_2021-02.parquet")], OLD)
    out = valid_rows(conform_all([new, old]))
    assert out.columns == TRIPS.names
    assert [f.dataType.simpleString() for f in out.schema.fields] == [t for _, t in TRIPS.columns]
    rows = sorted(out.collect(), key=lambda r: r["filename"])
    assert len(rows) == 3  # the identical pair stays a pair
    old_r = rows[0]
    assert old_r["filename"] == "21-02" and old_r["pulocationid"] == 48 and old_r["airport_fee"] == Decimal("1.2500")
    assert old_r["passenger_count"] == Decimal("3.0000") and old_r["vendorid"] == 2
    assert rows[1]["airport_fee"] is None and rows[1]["payment_type"] == 1


def test_one_bad_row_rejects_its_whole_file(spark):
    rows = [new_row("yellow_tripdata_2023-01.parquet"),
            new_row("yellow_tripdata_2023-02.parquet"), new_row("yellow_tripdata_2023-02.parquet", tpep_pickup_datetime=None),
            new_row("yellow_tripdata_2023-03.parquet", store_and_fwd_flag="YY"),
            new_row("yellow_tripdata_2023-04.parquet", store_and_fwd_flag=""),
            new_row("yellow_tripdata_2023-05.parquet", fare_amount=float("nan")),
            new_row("yellow_tripdata_2023-06.parquet", total_amount=1e15),
            new_row("yellow_tripdata_2023-07.parquet", payment_type=2**40)]
    old = [old_row("yellow_tripdata_2021-06.parquet", zone=48.7), old_row("yellow_tripdata_2021-07.parquet", zone=None)]
    cand = conform_all([spark.createDataFrame(rows, NEW), spark.createDataFrame(old, OLD)])
    report = {r["source_file"]: r for r in file_report(cand).collect()}
    good, bad = valid_files(file_report(cand))
    assert good == ["yellow_tripdata_2021-07.parquet", "yellow_tripdata_2023-01.parquet", "yellow_tripdata_2023-04.parquet"]
    assert report["yellow_tripdata_2023-02.parquet"]["bad_rows"] == 1
    assert report["yellow_tripdata_2023-02.parquet"]["row_count"] == 2
    assert "yellow_tripdata_2021-06.parquet" in bad
    assert valid_rows(cand, file_report(cand)).count() == 3


def test_unmonthly_name_has_no_label(spark):
    df = spark.createDataFrame([new_row("green_tripdata_2023-01.parquet")], NEW)
    assert conform(df).first()["filename"] is None


def test_a_file_that_turns_bad_after_checking_fails_the_write(spark):
    import pytest

    from farebox.sources.trip_files import guarded

    good = conform_all([spark.createDataFrame([new_row("yellow_tripdata_2023-01.parquet")], NEW)])
    bad = conform_all([spark.createDataFrame([new_row("yellow_tripdata_2023-01.parquet", store_and_fwd_flag="YY")], NEW)])
    assert guarded(good).count() == 1
    with pytest.raises(Exception, match="yellow_tripdata_2023-01.parquet"):
        guarded(bad).collect()


def test_a_file_whose_own_label_disagrees_is_rejected(spark):
    labelled = NEW + ", filename string"
    # Made-up files that carry their own label: one agrees with its name, one does not.
    rows = [new_row("yellow_tripdata_2023-01.parquet") + ("23-01",),
            new_row("yellow_tripdata_2023-02.parquet") + ("20-03",),
            new_row("yellow_tripdata_2023-03.parquet") + (None,)]
    report = {r["source_file"]: r["status"] for r in file_report(conform(spark.createDataFrame(rows, labelled))).collect()}
    assert report == {"yellow_tripdata_2023-01.parquet": "valid", "yellow_tripdata_2023-02.parquet": "rejected",
                      "yellow_tripdata_2023-03.parquet": "valid"}
