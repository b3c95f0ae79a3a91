"""Plain reads: previews, caller SQL, labels and time-range reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.labels import batch_label
from farebox.jobs.inputs import LABEL_SQL, labelled_trips, read, trips
from farebox.operators.limits import limit_rows
from farebox.session import new_run
from farebox.tables.catalog import run_sql
from farebox.tables.layout import partition_by_time, read_time_range


def preview_rows(spark: SparkSession, sf_dir: str, n: int = 50, order_by: list | None = None) -> DataFrame:
    """Any ``n`` rows of the trip files for a quick look, or the first ``n`` in ``order_by``."""
    return limit_rows(trips(spark, sf_dir), n, order_by)


TRIPS_BY_ZONE_SQL = """
SELECT pulocationid, count(*) AS trips, sum(fare_amount) AS fares, max(trip_distance) AS longest
FROM taxi_trips
WHERE trip_distance >= :min_distance
GROUP BY pulocationid
"""
"""An example caller statement: trips, fares and longest trip per zone above a distance."""


def run_sql_statement(spark: SparkSession, sf_dir: str, statement: str = TRIPS_BY_ZONE_SQL,
                      args: dict | None = None) -> DataFrame:
    """Register the trip tables as views and run a caller's statement on them."""
    for name in ("taxi_trips", "early_trips"):
        read(spark, sf_dir, name).createOrReplaceTempView(name)
    return run_sql(spark, statement, args if args is not None else {"min_distance": 10.0})


RUN_SQL_STATEMENT_SQL = TRIPS_BY_ZONE_SQL.replace(":min_distance", "10.0")


def time_range_read(spark: SparkSession, sf_dir: str, start: dt.datetime = dt.datetime(2023, 3, 1),
                    end: dt.datetime = dt.datetime(2023, 3, 8)) -> DataFrame:
    """Write the weekly-chunked copy, then read a time range from the chunks it overlaps."""
    run = new_run(spark, "time_range")
    table = run.table("trips_by_week")
    partition_by_time(spark, trips(spark, sf_dir), table)
    return read_time_range(spark, table, start, end)


TIME_RANGE_READ_SQL = """
SELECT * FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-03-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2023-03-08 00:00:00'
"""


def batch_label_from_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``YY-MM`` label of each object in the store listing, NULL for non-monthly names."""
    listing = read(spark, sf_dir, "source_listing")
    return listing.select("file_name", batch_label(F.col("file_name")).alias("filename"))


BATCH_LABEL_FROM_NAME_SQL = f"SELECT file_name, {LABEL_SQL.replace('source_file', 'file_name')} AS filename FROM source_listing"


def tag_rows_with_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every trip row with its file's label as the last column."""
    return labelled_trips(spark, sf_dir)


TAG_ROWS_WITH_LABEL_SQL = f"SELECT *, {LABEL_SQL} AS filename FROM taxi_trips"
