"""Monthly loads into a new trip table, and SQL on the tables they write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs.batches import manifest_sql
from farebox.jobs.inputs import CANDIDATES_SQL, CONFORMED_SQL, conformed_trips, read, trip_candidates
from farebox.jobs.rollups import rollup_sql
from farebox.plans.pipeline import run_pipeline
from farebox.plans.rollups import refresh_rollup
from farebox.plans.scheduled import scheduled_update as update_from_store
from farebox.plans.store_load import load_from_store as load_fetched
from farebox.schema import ROLLUP_TABLE, TRIPS
from farebox.session import new_run, work_root
from farebox.tables.catalog import append_rows, create_table, run_sql


def load_year_range(spark: SparkSession, sf_dir: str, start_year: int = 2021, end_year: int = 2023,
                    method: str = "skip") -> DataFrame:
    """Create, load, cluster and roll up in a new run; the per-month report."""
    run = new_run(spark, "year_range")
    result = run_pipeline(spark, run.database, trip_candidates(spark, sf_dir), read(spark, sf_dir, "source_listing"),
                          start_year, end_year, method)
    return result.report


LOAD_YEAR_RANGE_SQL = f"""
WITH f AS (SELECT source_file, count(*) AS n, bool_and(row_ok) AS ok FROM ({CANDIDATES_SQL}) GROUP BY source_file),
m AS ({manifest_sql(2021, 2023)})
SELECT m.filename,
       CASE WHEN l.size_bytes IS NULL OR l.size_bytes <= 0 THEN 'missing'
            WHEN f.ok = false THEN 'rejected' ELSE 'loaded' END AS status,
       CAST(CASE WHEN l.size_bytes > 0 AND coalesce(f.ok, true) THEN coalesce(f.n, 0) ELSE 0 END AS BIGINT) AS row_count
FROM m LEFT JOIN source_listing l ON l.file_name = m.file_name LEFT JOIN f ON f.source_file = m.file_name
"""


def load_from_store(spark: SparkSession, sf_dir: str, start_year: int = 2021, end_year: int = 2023,
                    method: str = "skip", listing: DataFrame | None = None) -> DataFrame:
    """Fetch the months of a year range from the file store, load, cluster and roll up; the per-month report.

    The store's objects are those of ``source_listing``, or of ``listing``, at their URLs.
    """
    run = new_run(spark, "store_load")
    objects = listing if listing is not None else read(spark, sf_dir, "source_listing")
    return load_fetched(spark, run.database, objects, run.folder("staged"), start_year, end_year, method).report


def scheduled_update(spark: SparkSession, sf_dir: str, start_year: int = 2021, end_year: int = 2023, listing: DataFrame | None = None,
                     database: str = "farebox", since: dt.datetime | None = None) -> DataFrame:
    """Load the months that are new or republished in the file store since the last run; the per-month report.

    Unlike the other loads, it works on ``database``, which the session's catalog must
    keep from run to run; it is created if absent.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    objects = listing if listing is not None else read(spark, sf_dir, "source_listing")
    staged = f"{work_root(spark)}/farebox/staged"
    return update_from_store(spark, database, objects, staged, start_year, end_year, since).report


HIGHEST_FARE_DAYS_SQL = """
WITH ranked AS (SELECT pulocationid, bucket, sum_fare,
                       row_number() OVER (PARTITION BY pulocationid ORDER BY sum_fare DESC NULLS LAST, bucket) AS place
                FROM yellow_taxi_trips_pickup_loc)
SELECT r.pulocationid, r.bucket, r.sum_fare, count(*) AS trips, max(t.trip_distance) AS longest_trip
FROM ranked r JOIN yellow_taxi_trips t
  ON t.pulocationid IS NOT DISTINCT FROM r.pulocationid
 AND t.tpep_pickup_datetime >= r.bucket AND t.tpep_pickup_datetime < r.bucket + INTERVAL '1' DAY
WHERE r.place = 1
GROUP BY r.pulocationid, r.bucket, r.sum_fare
"""
"""An example statement on loaded tables: each pickup zone's day of highest fares."""


def query_loaded_tables(spark: SparkSession, sf_dir: str, statement: str = HIGHEST_FARE_DAYS_SQL,
                        args: dict | None = None) -> DataFrame:
    """Load every valid file and its rollup, then run a caller's statement on both tables by name."""
    run = new_run(spark, "query_loaded")
    table = run.table(TRIPS.name)
    create_table(spark, table)
    append_rows(conformed_trips(spark, sf_dir), table)
    refresh_rollup(spark, table, run.table(ROLLUP_TABLE))
    return run_sql(spark, statement, args, run.database)


QUERY_LOADED_TABLES_SQL = f"""
WITH yellow_taxi_trips AS ({CONFORMED_SQL}),
yellow_taxi_trips_pickup_loc AS ({rollup_sql("date_trunc('day', tpep_pickup_datetime)", f"({CONFORMED_SQL})")})
SELECT * FROM ({HIGHEST_FARE_DAYS_SQL})
"""
