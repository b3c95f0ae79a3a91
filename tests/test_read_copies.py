"""Read copies: equal to the table after any change, other batches' files untouched, files skipped by each key."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farebox.jobs.inputs import labelled_trips
from farebox.plans.read_copies import chunked_name, refresh_read_copies
from farebox.schema import spec_of
from farebox.session import new_run
from farebox.tables import catalog
from farebox.tables.layout import TRIP_KEY_SETS, copy_name
from tests.bags import bag


def _files(spark, name: str) -> dict[str, set[str]]:
    out: dict[str, set[str]] = {}
    for path in spark.table(name).inputFiles():
        out.setdefault(path.split("filename=")[1].split("/")[0], set()).add(path)
    return out


def test_only_changed_batches_are_rewritten(spark, small_dir):
    rows = labelled_trips(spark, small_dir).where("filename in ('22-01', '22-02', '22-03', '22-04')")
    # A row without pickup time, and one picked up years before its month.
    rows = rows.withColumn("tpep_pickup_datetime", F.when(F.col("pulocationid") % 50 == 0, F.lit(None)).otherwise(F.col("tpep_pickup_datetime")))
    spec = spec_of(rows)
    table = new_run(spark, "copies_test").table("trips")
    catalog.create_table(spark, table, spec)
    catalog.append_rows(rows, table, spec)
    copies = [*(copy_name(table, k) for k in TRIP_KEY_SETS), chunked_name(table)]

    def check():
        want = bag(spark.table(table).select(*rows.columns).collect())
        assert all(bag(spark.table(c).select(*rows.columns).collect()) == want for c in copies)
        return {c: _files(spark, c) for c in copies}

    assert len(refresh_read_copies(spark, table)["changed"]) == 4
    before = check()
    catalog.replace_batches(rows.where("filename = '22-01' and fare_amount >= 0"), table, spec)
    catalog.delete_batch(spark, table, "22-02", spec)
    catalog.append_rows(rows.where("filename = '22-03'"), table, spec)
    assert refresh_read_copies(spark, table) == {"changed": ["22-01", "22-03"], "removed": ["22-02"]}
    after = check()
    for c in copies:
        assert after[c]["22-04"] == before[c]["22-04"]
        assert "22-02" not in after[c] and not after[c]["22-01"] & before[c]["22-01"]
    assert refresh_read_copies(spark, table) == {"changed": [], "removed": []}
    assert check() == after


def test_what_one_task_sorts_does_not_grow_with_the_table(spark):
    """Made-up trips of nine months, in a session that would read all of them in one task."""
    months = F.format_string("22-%02d", F.col("id") % 9 + 1)
    rows = spark.range(900).select(
        (F.col("id") % 6).cast("double").alias("passenger_count"), F.col("id").cast("double").alias("fare_amount"),
        (F.col("id") % 263).cast("int").alias("pulocationid"), (F.col("id") % 91).cast("double").alias("trip_distance"),
        F.lit("2022-01-05").cast("timestamp_ntz").alias("tpep_pickup_datetime"), months.alias("filename"))
    spec = spec_of(rows)
    table = new_run(spark, "sort_test").table("trips")
    catalog.create_table(spark, table, spec)
    catalog.append_rows(rows, table, spec)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        refresh_read_copies(spark, table)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    for name in [*(copy_name(table, k) for k in TRIP_KEY_SETS), chunked_name(table)]:
        batches: dict[str, set[str]] = {}
        for label, files in _files(spark, name).items():
            for path in files:
                batches.setdefault(path.rsplit("/", 1)[1].split("-")[1], set()).add(label)  # part-<task>-...
        assert max(map(len, batches.values())) <= 4
        assert bag(spark.table(name).select(*rows.columns).collect()) == bag(rows.collect())


def test_a_filter_on_any_one_key_skips_files(spark):
    """Made-up trips whose passengers, fare and zone are independent of each other."""
    ids = F.col("id")
    rows = spark.range(0, 40_000, 1, 4).select(
        (ids * 7919 % 6).cast("double").alias("passenger_count"), (ids * 104729 % 997).cast("double").alias("fare_amount"),
        (ids * 1299709 % 263).cast("int").alias("pulocationid"), (ids * 15485863 % 991).cast("double").alias("trip_distance"),
        F.lit("2022-01-05").cast("timestamp_ntz").alias("tpep_pickup_datetime"), F.lit("22-01").alias("filename"))
    spec = spec_of(rows)
    table = new_run(spark, "skip_test").table("trips")
    catalog.create_table(spark, table, spec)
    catalog.append_rows(rows, table, spec)
    refresh_read_copies(spark, table, files_per_copy=32)
    for keys in TRIP_KEY_SETS[1:]:
        files = [pq.ParquetFile(p.removeprefix("file://")) for p in spark.table(copy_name(table, keys)).inputFiles()]
        for key in keys:
            column = files[0].schema_arrow.names.index(key)
            ranges = [f.metadata.row_group(0).column(column).statistics for f in files]
            value = rows.agg(F.max(key)).first()[0] // 2
            hit = sum(r.min <= value <= r.max for r in ranges)
            assert len(files) >= 16 and hit <= 0.7 * len(files), (key, hit, len(files))
