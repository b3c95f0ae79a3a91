"""Stops at any step, months in several files, and values that the tables do not hold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.jobs.inputs import read, trip_candidates
from farebox.operators.percentile import above_percentile
from farebox.operators.quality import batch_quality_summary
from farebox.plans.ingest import append_batch, load_months
from farebox.schema import TRIP_FILE_DDL, TRIPS
from farebox.session import new_run
from farebox.streaming import file_loader
from farebox.tables.catalog import append_rows, create_table, delete_batch, stored_labels
from farebox.tables.commits import committing
from tests.bags import bag


def _trips(spark, label, n):
    """Made-up typed trips of one batch."""
    ts = dt.datetime(2023, int(label[-2:]), 5, 8)
    rows = spark.range(n).select(F.lit(ts).cast("timestamp_ntz").alias("tpep_pickup_datetime"), F.lit(161).alias("pulocationid"), F.col("id").alias("fare_amount"), F.lit(label).alias("filename"))
    return rows.select(*(F.col(c).cast(t).alias(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in TRIPS.columns))


@pytest.mark.parametrize("cap", [1, 4, 100])
def test_month_in_several_files_loads_whole(spark, cap):
    run = new_run(spark, "parts_test")
    landing, table = run.folder("landing"), run.table("trips")
    when = dt.datetime(2023, 1, 10, 8)
    trips = [(1, when, when, 1.0, 1.0, 1.0, "N", i + 1, 1, 1, 10.0, 0.0, 0.5, 0.0, 0.0, 0.3, 10.0, None, None) for i in range(12)]
    month = spark.createDataFrame(trips, TRIP_FILE_DDL)
    month.repartition(6).write.parquet(f"{landing}/yellow_tripdata_2023-01.parquet")
    month.drop("tpep_pickup_datetime").coalesce(1).write.parquet(f"{landing}/yellow_tripdata_2023-02.parquet")
    file_loader.start_file_loader(spark, landing, table, run.table("landed"), run.folder("ckpt"), files_per_trigger=cap).awaitTermination()
    assert spark.table(table).groupBy("filename").count().collect() == [("23-01", 12)]
    assert {(r.source_file[-10:-8], r.status) for r in spark.table(run.table("landed")).collect()} == {("01", "loaded"), ("02", "rejected")}


def test_half_a_month_is_not_loaded(spark, small_dir):
    table = new_run(spark, "half_test").table("trips")
    create_table(spark, table)
    month = trip_candidates(spark, small_dir).where("filename = '22-01'")
    with pytest.raises(KeyboardInterrupt), committing(spark, table, ["22-01"], "filename"):
        month.limit(5).select(*TRIPS.names).write.insertInto(table)
        raise KeyboardInterrupt
    assert stored_labels(spark, table) == set() and spark.table(table).count() == 5
    listing = read(spark, small_dir, "source_listing").where("file_name = 'yellow_tripdata_2022-01.parquet'")
    for status in ("loaded", "skipped"):
        report = load_months(spark, table, month, listing, 2022, 2022).report
        assert report.where("filename = '22-01'").first().status == status
        assert bag(spark.table(table).collect()) == bag(month.select(*TRIPS.names).collect())


def test_a_late_bad_part_takes_its_month_away(spark):
    run = new_run(spark, "late_test")
    landing, table = run.folder("landing"), run.table("trips")
    good = _trips(spark, "23-01", 5).drop("filename")
    for part in (good, good.withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz"))):
        part.coalesce(1).write.mode("append").parquet(f"{landing}/yellow_tripdata_2023-01.parquet")
        file_loader.start_file_loader(spark, landing, table, run.table("landed"), run.folder("ckpt")).awaitTermination()
        assert spark.table(table).count() == (5 if part is good else 0)


def test_a_batch_with_another_label_is_refused(spark):
    table = new_run(spark, "label_test").table("trips")
    create_table(spark, table)
    with pytest.raises(RuntimeError):
        append_batch(spark, table, _trips(spark, "23-01", 3), "23-02")
    assert spark.table(table).count() == 0


def test_decimal_bound_reaches_the_scan_and_keeps_ties(spark):
    path = new_run(spark, "bound_test").folder("d")
    spark.range(1, 11).select((F.col("id") * Decimal("0.1")).cast("decimal(18,4)").alias("d")).union(spark.sql("SELECT CAST(0.9 AS DECIMAL(18,4))")).write.parquet(path)
    kept = above_percentile(spark.read.parquet(path), "d", 0.9)
    assert sorted(r.d for r in kept.collect()) == [Decimal("0.9"), Decimal("0.9"), Decimal("1.0")]
    assert "GreaterThanOrEqual(d" in kept._jdf.queryExecution().toString()


def test_repeats_differ_by_where_nulls_are(spark):
    when = dt.datetime(2023, 1, 1)
    rows = [("23-01", when, None, 1), ("23-01", when, 1, None), ("23-01", when, 1, None)]
    trips = spark.createDataFrame(rows, "filename string, tpep_pickup_datetime timestamp_ntz, a int, b int")
    assert batch_quality_summary(trips).first()["repeated_rows"] == 1
