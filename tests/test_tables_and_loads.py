"""The trip table, Skip and Replace loads, the rollup refresh and the layouts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.jobs.inputs import labelled_trips, read, trip_candidates, trips
from farebox.plans.ingest import append_batch, load_months
from farebox.plans.rollups import materialize_rollup
from farebox.schema import TRIPS, spec_of
from farebox.session import new_run
from farebox.sources.trip_files import SOURCE_FILE, restrict_to
from farebox.tables import catalog
from farebox.tables.layout import TRIP_KEY_SETS, cluster_copies, copy_name, partition_by_time, read_time_range
from tests.bags import bag


@pytest.fixture()
def run(spark):
    return new_run(spark, "test")


def _table(spark, run):
    t = run.table(TRIPS.name)
    catalog.create_table(spark, t)
    catalog.create_table(spark, t)  # a second create changes nothing
    return t


def test_all_tasks_share_a_batch_written_alone(spark, run):
    """Made-up trips of one month, a second apart."""
    time = F.timestamp_seconds(F.lit(1_640_995_200) + F.col("id")).cast("timestamp_ntz")
    rows = spark.range(0, 300_000, 1, 2).select(F.xxhash64("id").cast("double").alias("trip_distance"),
                                                time.alias("tpep_pickup_datetime"), F.lit("22-01").alias("filename"))
    spec, t = spec_of(rows), run.table("alone")
    catalog.create_table(spark, t, spec)
    assert catalog.append_rows(rows, t, spec, ["22-01"]) == 300_000
    assert len(catalog.current_files(spark, t, spec)["22-01"]) > 1
    assert bag(spark.table(t).where("trip_distance > 9e18").collect()) == bag(rows.where("trip_distance > 9e18").collect())


def test_skip_twice_equals_once(spark, small_dir, run):
    t = _table(spark, run)
    cand, listing = trip_candidates(spark, small_dir), read(spark, small_dir, "source_listing")
    first = load_months(spark, t, cand, listing, 2022, 2023, "skip")
    once = bag(spark.table(t).collect())
    second = load_months(spark, t, cand, listing, 2022, 2023, "skip")
    assert bag(spark.table(t).collect()) == once
    loaded = {r["filename"] for r in first.report.collect() if r["status"] == "loaded"}
    assert {r["filename"] for r in second.report.collect() if r["status"] == "skipped"} == loaded
    assert "yellow_tripdata_2022-09.parquet" in first.rejected
    assert {r["status"] for r in second.report.collect()} <= {"skipped", "missing", "rejected"}


def test_replace_equals_fresh_load_and_keeps_other_batches(spark, small_dir, run):
    t = _table(spark, run)
    cand, listing = trip_candidates(spark, small_dir), read(spark, small_dir, "source_listing")
    load_months(spark, t, cand, listing, 2021, 2023, "skip")
    early_rows = bag(spark.table(t).where(F.col("filename").startswith("21-")).collect())
    cheaper = cand.where(~F.col(SOURCE_FILE).startswith("yellow_tripdata_2022-05") | (F.col("fare_amount") >= 10))
    out = load_months(spark, t, cheaper, listing, 2022, 2023, "replace")
    fresh = run.table("fresh")
    catalog.create_table(spark, fresh)
    load_months(spark, fresh, cheaper.where(~F.col("filename").startswith("21-")), listing, 2022, 2023, "skip")
    got = spark.table(t)
    assert bag(got.where(~F.col("filename").startswith("21-")).collect()) == bag(spark.table(fresh).collect())
    assert bag(got.where(F.col("filename").startswith("21-")).collect()) == early_rows
    status = {r["filename"]: r for r in out.report.collect()}
    assert status["22-05"]["status"] == "replaced" and status["22-05"]["rows_after"] < status["22-05"]["rows_before"]
    assert status["23-08"]["status"] == "missing"


def test_replace_with_missing_or_empty_files(spark, small_dir, run):
    t = _table(spark, run)
    cand, listing = trip_candidates(spark, small_dir), read(spark, small_dir, "source_listing")
    load_months(spark, t, cand, listing, 2023, 2023, "skip")
    before = catalog.current_files(spark, t)
    gone = listing.where(F.col("file_name") != "yellow_tripdata_2023-02.parquet")
    empty = cand.where(F.col(SOURCE_FILE) != "yellow_tripdata_2023-03.parquet")
    rep = {r["filename"]: r for r in load_months(spark, t, empty, gone, 2023, 2023, "replace").report.collect()}
    assert rep["23-02"]["status"] == "missing" and rep["23-02"]["rows_after"] == rep["23-02"]["rows_before"] > 0
    assert rep["23-03"]["rows_after"] == 0
    after = catalog.current_files(spark, t)
    assert after["23-02"] == before["23-02"] and "23-03" not in after


def test_failed_write_raises_and_keeps_old_rows(spark, small_dir, run):
    t = _table(spark, run)
    rows = restrict_to(trip_candidates(spark, small_dir), SOURCE_FILE, ["yellow_tripdata_2023-01.parquet"]).select(*TRIPS.names)
    assert catalog.append_rows(rows, t) > 0
    old = bag(spark.table(t).collect())
    broken = rows.withColumn("vendorid", F.when(F.col("vendorid").isNotNull(), F.raise_error("disk full")).cast("bigint"))
    with pytest.raises(RuntimeError, match="failed"):
        catalog.replace_batches(broken, t)
    assert bag(spark.table(t).collect()) == old


def test_append_batch_doubles_on_repeat(spark, small_dir, run):
    t = _table(spark, run)
    rows = restrict_to(trip_candidates(spark, small_dir), SOURCE_FILE, ["yellow_tripdata_2023-01.parquet"]).select(*TRIPS.names)
    n = rows.count()
    assert append_batch(spark, t, rows, "23-01").first()["row_count"] == n
    append_batch(spark, t, rows, "23-01")
    assert spark.table(t).count() == 2 * n


def test_delete_and_truncate(spark, small_dir, run):
    t = _table(spark, run)
    load_months(spark, t, trip_candidates(spark, small_dir), read(spark, small_dir, "source_listing"), 2023, 2023)
    n = spark.table(t).count()
    k = spark.table(t).where(F.col("filename") == "23-05").count()
    catalog.delete_batch(spark, t, "23-05")
    catalog.delete_batch(spark, t, "23-05")
    assert spark.table(t).count() == n - k
    with pytest.raises(ValueError):
        catalog.delete_batch(spark, t, "23-05' OR '1'='1")
    catalog.truncate_table(spark, t)
    assert spark.table(t).count() == 0 and spark.table(t).columns == TRIPS.names
    assert catalog.stored_labels(spark, t) == set()
    rerun = load_months(spark, t, trip_candidates(spark, small_dir), read(spark, small_dir, "source_listing"), 2023, 2023)
    assert "skipped" not in {r["status"] for r in rerun.report.collect()}
    assert spark.table(t).count() == n


def test_materialize_leaves_an_existing_table(spark, small_dir, run):
    view = f"trips_{run.database}"
    trips(spark, small_dir).createOrReplaceTempView(view)
    r = run.table("stored")
    assert materialize_rollup(spark, view, r)
    n = spark.table(r).count()
    trips(spark, small_dir).limit(10).createOrReplaceTempView(view)
    assert not materialize_rollup(spark, view, r)
    assert spark.table(r).count() == n


def test_time_chunks_prune_and_keep_rows(spark, small_dir, run):
    src = trips(spark, small_dir)
    chunked = partition_by_time(spark, src, run.table("by_week"))
    assert bag(chunked.drop("chunk").collect()) == bag(src.collect())
    start, end = dt.datetime(2023, 3, 1), dt.datetime(2023, 3, 8)
    got = read_time_range(spark, run.table("by_week"), start, end)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(chunk" in plan and "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    t = F.col("tpep_pickup_datetime")
    assert bag(got.collect()) == bag(src.where((t >= F.lit(start)) & (t < F.lit(end))).collect())
    files = got.inputFiles()
    assert files and all("chunk=2023-02-27" in f or "chunk=2023-03-06" in f for f in files)


def test_cluster_copies_keep_the_bag(spark, small_dir, run):
    src = labelled_trips(spark, small_dir)
    names = cluster_copies(spark, src, run.table("trips"))
    assert names == [copy_name(run.table("trips"), k) for k in TRIP_KEY_SETS]
    expected = bag(src.collect())
    for name in names:
        assert bag(spark.table(name).select(*src.columns).collect()) == expected
    plan = spark.table(names[0]).where(F.col("filename") == "23-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(filename" in plan


def test_a_hot_batch_spreads_over_tasks(spark, small_dir, run):
    """One label holding most rows is split across several writers, not one task."""
    from farebox.jobs.inputs import conformed_trips

    t = _table(spark, run)
    rows = conformed_trips(spark, small_dir)
    hot = rows.withColumn("filename", F.when(F.col("filename") != "23-01", F.lit("22-01")).otherwise(F.col("filename")))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(key)
    try:
        spark.conf.set(key, "16k")
        catalog.append_rows(hot.repartition(8), t)
    finally:
        spark.conf.set(key, previous)
    files = catalog.current_files(spark, t)
    assert len(files["22-01"]) > 1  # split by adaptive execution, not written by one task
    assert bag(spark.table(t).collect()) == bag(hot.collect())


def test_time_range_read_ignores_the_session_zone(spark, small_dir, run):
    src = trips(spark, small_dir)
    partition_by_time(spark, src, run.table("by_week_tz"))
    start, end = dt.datetime(2023, 3, 12), dt.datetime(2023, 3, 13)  # a daylight-saving change in New York
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = bag(read_time_range(spark, run.table("by_week_tz"), start, end).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert bag(read_time_range(spark, run.table("by_week_tz"), start, end).collect()) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert sum(utc.values()) > 0
