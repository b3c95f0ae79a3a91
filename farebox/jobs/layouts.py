"""Read-optimised copies: weekly time chunks and the clustered lookup copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs.inputs import LABEL_SQL, labelled_trips
from farebox.session import new_run
from farebox.tables.layout import TRIP_KEY_SETS, cluster_copies, copy_name, partition_by_time


def partition_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the trip table split into Monday-aligned 7-day chunks; read it back."""
    run = new_run(spark, "by_week")
    return partition_by_time(spark, labelled_trips(spark, sf_dir), run.table("trips_by_week"))


PARTITION_BY_WEEK_SQL = f"""
SELECT *, {LABEL_SQL} AS filename,
       time_bucket(INTERVAL '7 days', tpep_pickup_datetime, TIMESTAMP '2000-01-03') AS chunk
FROM taxi_trips
"""


def cluster_trip_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the four clustered read copies; return the distance-clustered one."""
    run = new_run(spark, "cluster")
    base = run.table("trips")
    cluster_copies(spark, labelled_trips(spark, sf_dir), base)
    return spark.table(copy_name(base, TRIP_KEY_SETS[1]))


CLUSTER_TRIP_TABLE_SQL = f"SELECT *, {LABEL_SQL} AS filename FROM taxi_trips"
