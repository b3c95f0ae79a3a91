"""The file path: stage from a store, read drifting layouts, load, preview."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.jobs import reads
from farebox.jobs.inputs import read, trip_candidates
from farebox.operators.limits import limit_rows
from farebox.plans.ingest import load_months
from farebox.schema import TRIPS
from farebox.session import new_run
from farebox.sources.manifest import month_manifest
from farebox.sources.staging import stage_sources
from farebox.sources.trip_files import read_trip_files
from farebox.tables import catalog
from tests.bags import bag


def test_stage_then_read_then_load_equals_the_table_path(spark, small_dir):
    run = new_run(spark, "files_test")
    urls = []
    for name in ("taxi_trips", "early_trips"):
        store = run.folder(f"store/{name}")
        read(spark, small_dir, name).repartition("source_file").write.partitionBy("source_file").parquet(store)
        urls += [(r[0], f"{store}/source_file={r[0]}") for r in read(spark, small_dir, name).select("source_file").distinct().collect()]
    local = spark.createDataFrame(urls, "file_name string, url string")
    listing = read(spark, small_dir, "source_listing").drop("url").join(local, "file_name", "left")
    staged = stage_sources(month_manifest(spark, 2021, 2023), listing, run.folder("staged"))
    status = {r["filename"]: r for r in staged.collect()}
    assert status["21-03"]["status"] == "missing" and status["23-08"]["status"] == "missing"
    assert {r["status"] for r in status.values()} == {"available", "missing"}
    paths = [r["staged_path"] for r in status.values() if r["status"] == "available"]
    from_files = read_trip_files(spark, paths)
    assert bag(from_files.drop("_row_ok").collect()) == bag(trip_candidates(spark, small_dir).drop("_row_ok").collect())
    t1, t2 = run.table("from_files"), run.table("from_tables")
    for t, cand in ((t1, from_files), (t2, trip_candidates(spark, small_dir))):
        catalog.create_table(spark, t)
        load_months(spark, t, cand, listing, 2021, 2023)
    assert bag(spark.table(t1).collect()) == bag(spark.table(t2).collect())


def test_failed_transfer_is_not_missing(spark, small_dir):
    run = new_run(spark, "files_fail")
    # A made-up listing whose object cannot be fetched from where it claims to be.
    listing = spark.createDataFrame([("yellow_tripdata_2022-01.parquet", run.folder("nowhere/x"), 5)],
                                    "file_name string, url string, size_bytes bigint")
    rows = {r["filename"]: r for r in stage_sources(month_manifest(spark, 2022, 2022), listing, run.folder("s")).collect()}
    assert rows["22-01"]["status"] == "failed" and rows["22-01"]["error"]
    assert rows["22-02"]["status"] == "missing"


def test_previews(spark, small_dir):
    assert reads.preview_rows(spark, small_dir).count() == 50
    ordered = reads.preview_rows(spark, small_dir, 5, [F.col("trip_distance").desc()]).collect()
    top = sorted((r[0] for r in read(spark, small_dir, "taxi_trips").select("trip_distance").collect()
                  if r[0] is not None), reverse=True)[:5]
    assert [r["trip_distance"] for r in ordered] == top
    assert limit_rows(read(spark, small_dir, "taxi_trips"), 10**9).count() == read(spark, small_dir, "taxi_trips").count()
    plan = limit_rows(read(spark, small_dir, "taxi_trips"), 5, ["fare_amount"])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert TRIPS.label_column not in reads.preview_rows(spark, small_dir).columns


def test_copied_bytes_match_the_source(spark, small_dir):
    import os

    run = new_run(spark, "files_bytes")
    src = run.folder("store/one.parquet")
    read(spark, small_dir, "events").coalesce(1).write.parquet(src)
    listing = spark.createDataFrame([("yellow_tripdata_2022-03.parquet", src, 10)],
                                    "file_name string, url string, size_bytes bigint")
    row = [r for r in stage_sources(month_manifest(spark, 2022, 2022), listing, run.folder("s")).collect()
           if r["filename"] == "22-03"][0]
    on_disk = sum(os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(src) for f in fs)
    assert row["status"] == "available" and row["copied_bytes"] == on_disk
