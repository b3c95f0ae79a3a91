"""What is kept current from run to run: months of a file store, and an exact percentile."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.jobs.inputs import labelled_trips, trips
from farebox.operators.percentile import exact_percentile, percentile_of_counts
from farebox.plans import stored_percentile
from farebox.plans.scheduled import scheduled_update
from farebox.schema import TRIPS, spec_of
from farebox.session import new_run
from farebox.tables import catalog
from tests.bags import bag


def test_scheduled_runs_fetch_what_is_new_and_retry_what_failed(spark, small_dir):
    run = new_run(spark, "scheduled_test")
    rows = trips(spark, small_dir)
    store = run.folder("store")
    names = {m: f"yellow_tripdata_2022-{m}.parquet" for m in ("01", "02")}
    for name in names.values():
        rows.where(F.col("source_file") == name).drop("source_file").write.parquet(f"{store}/{name}")
    rows.where((F.col("source_file") == names["01"]) & (F.col("fare_amount") >= 10)).drop("source_file").write.parquet(f"{store}/new/{names['01']}")

    def update(day_01, url_01, url_02):
        objects = [(names["01"], 9, url_01, dt.datetime(2022, 3, day_01)), (names["02"], 9, url_02, dt.datetime(2022, 4, 1))]
        listing = spark.createDataFrame(objects, "file_name string, size_bytes bigint, url string, last_modified timestamp_ntz")
        report = scheduled_update(spark, run.database, listing, run.folder("staged"), 2022, 2022).report.collect()
        assert all(r.status == "missing" for r in report if r.filename > "22-02")
        return [(r.status, r.rows_before > 0, r.rows_after > 0) for r in sorted(report)[:2]]

    first, second, corrected = f"{store}/{names['01']}", f"{store}/{names['02']}", f"{store}/new/{names['01']}"
    assert update(1, first, second + ".gone") == [("loaded", False, True), ("failed", False, False)]
    assert update(1, first, second) == [("unchanged", True, True), ("loaded", False, True)]
    table = f"{run.database}.{TRIPS.name}"
    files = catalog.current_files(spark, table)
    assert update(1, first, second) == [("unchanged", True, True)] * 2
    assert update(2, corrected + ".gone", second) == [("failed", True, True), ("unchanged", True, True)]
    assert catalog.current_files(spark, table) == files
    assert update(2, corrected, second) == [("replaced", True, True), ("unchanged", True, True)]
    assert spark.table(table).where("filename = '22-01' and fare_amount < 10").count() == 0
    assert catalog.current_files(spark, table)["22-02"] == files["22-02"]


def test_stored_percentile_equals_a_fresh_one_and_reads_changed_batches_only(spark, small_dir, monkeypatch):
    rows = labelled_trips(spark, small_dir).where("filename in ('22-01', '22-02', '22-03')")
    spec = spec_of(rows)
    table = new_run(spark, "bound_by_load").table("trips")
    catalog.create_table(spark, table, spec)
    read = []
    changed_rows = stored_percentile.changed_rows
    monkeypatch.setattr(stored_percentile, "changed_rows", lambda s, t, labels: read.append(labels) or changed_rows(s, t, labels))
    assert stored_percentile.current_bound(spark, table, "trip_distance") == stored_percentile.Bound(None, 0, 0)
    assert stored_percentile.rows_above(spark, table, "trip_distance").count() == 0
    for change in (lambda: catalog.append_rows(rows, table, spec),
                   lambda: catalog.replace_batches(rows.where("filename = '22-02' and trip_distance > 3"), table, spec),
                   lambda: catalog.delete_batch(spark, table, "22-01", spec)):
        change()
        now = spark.table(table)
        fresh = exact_percentile(now, "trip_distance").value
        long = now.where(F.col("trip_distance") >= fresh)
        assert stored_percentile.current_bound(spark, table, "trip_distance") == stored_percentile.Bound(fresh, now.count(), long.count())
    assert bag(stored_percentile.rows_above(spark, table, "trip_distance").collect()) == bag(long.collect())
    assert read == [["22-01", "22-02", "22-03"], ["22-02"]]


@pytest.mark.parametrize("p", [0.0, 0.5, 0.9, 1.0])
def test_percentile_of_counts_with_ties_and_extremes(spark, p):
    """Few bins and a small limit, so that the search narrows several times."""
    counts = [(0.5, 40), (1.5, 3), (0.5, 7), (2.25, 30), (-4.0, 1), (3e5, 2), (None, 9), (2.5, 11), (2.75, 6)]
    df = spark.createDataFrame(counts, "v double, n bigint")
    single = df.select("v", F.explode(F.sequence(F.lit(1), "n")))
    got = percentile_of_counts(df, "v", "n", p, buckets=4, detail_limit=5)
    want = exact_percentile(single, "v", p, method="builtin")
    assert got.n == want.n and got.value == pytest.approx(want.value, rel=1e-12)
