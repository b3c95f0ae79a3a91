"""The streaming rollup and the landing-folder loader: restarts, late rows, watermarks."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from farebox.jobs.inputs import read, trip_candidates
from farebox.schema import TRIP_FILE_DDL
from farebox.session import new_run
from farebox.sources.trip_files import valid_rows
from farebox.streaming import file_loader
from tests.bags import bag


def _file(spark, path, rows):
    spark.createDataFrame(rows, TRIP_FILE_DDL).coalesce(1).write.parquet(path)


# Made-up trips for the test, landed as small files.
def _trip(ts, zone=161, pax=1.0, fare=10.0):
    return (1, ts, ts, pax, 1.0, 1.0, "N", zone, 1, 1, fare, 0.0, 0.5, 0.0, 0.0, 0.3, fare, None, None)


def test_loader_restarts_without_double_loading(spark, small_dir):
    run = new_run(spark, "loader_test")
    landing, ckpt = run.folder("landing"), run.folder("ckpt")
    table, report = run.table("trips"), run.table("landed")
    taxi, early = read(spark, small_dir, "taxi_trips"), read(spark, small_dir, "early_trips")
    early.repartition("source_file").write.partitionBy("source_file").parquet(landing)
    file_loader.start_file_loader(spark, landing, table, report, ckpt, files_per_trigger=3).awaitTermination()
    taxi.repartition("source_file").write.mode("append").partitionBy("source_file").parquet(landing)
    for _ in range(2):
        file_loader.start_file_loader(spark, landing, table, report, ckpt).awaitTermination()
    expected = valid_rows(trip_candidates(spark, small_dir))
    assert bag(spark.table(table).collect()) == bag(expected.collect())
    rejected = {r["source_file"] for r in spark.table(report).where(F.col("status") == "rejected").collect()}
    assert rejected == {"yellow_tripdata_2021-06.parquet", "yellow_tripdata_2022-09.parquet", "yellow_tripdata_2023-04.parquet"}
