"""Long trips: the exact distance percentile and the inclusive filter above it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.inputs import CONFORMED_SQL, LABEL_SQL, conformed_trips, labelled_trips, read, trips
from farebox.operators import percentile
from farebox.operators.limits import limit_rows

P90 = 0.9


def long_trips_p90(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every trip at or above the exact 90th percentile of distance, ties included."""
    return percentile.above_percentile(labelled_trips(spark, sf_dir), "trip_distance", P90)


LONG_TRIPS_P90_SQL = f"""
SELECT *, {LABEL_SQL} AS filename FROM taxi_trips
WHERE trip_distance >= (SELECT quantile_cont(trip_distance, 0.9) FROM taxi_trips)
"""


def long_trips_first_1000(spark: SparkSession, sf_dir: str, n: int = 1000) -> DataFrame:
    """Up to ``n`` arbitrary long trips; the threshold still comes from the whole table."""
    return limit_rows(long_trips_p90(spark, sf_dir), n)


def distance_percentile(spark: SparkSession, sf_dir: str, p: float = P90) -> DataFrame:
    """The exact interpolated percentile of trip distance, with the value count."""
    return percentile.percentile_frame(trips(spark, sf_dir), "trip_distance", p)


DISTANCE_PERCENTILE_SQL = """
SELECT 0.9::DOUBLE AS p, quantile_cont(trip_distance, 0.9) AS percentile, count(trip_distance) AS n_values
FROM taxi_trips
"""


def approx_distance_percentile(spark: SparkSession, sf_dir: str, p: float = P90, rank_error: float = 0.001) -> DataFrame:
    """A sketch estimate of the distance percentile within a stated rank error."""
    return percentile.approx_percentile(trips(spark, sf_dir), "trip_distance", p, rank_error)


def events_above_p90_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same inclusive percentile filter on another table: events by value."""
    return percentile.above_percentile(read(spark, sf_dir, "events"), "value", P90)


EVENTS_ABOVE_P90_VALUE_SQL = """
SELECT * FROM events WHERE value >= (SELECT quantile_cont(value, 0.9) FROM events)
"""


def full_history_long_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long trips over every loadable file of both layouts, conformed."""
    return percentile.above_percentile(conformed_trips(spark, sf_dir), "trip_distance", P90)


FULL_HISTORY_LONG_TRIPS_SQL = f"""
WITH t AS ({CONFORMED_SQL})
SELECT * FROM t WHERE trip_distance >= (SELECT quantile_cont(trip_distance::DOUBLE, 0.9) FROM t)
"""


def long_trips_by_zone(spark: SparkSession, sf_dir: str, p: float = P90) -> DataFrame:
    """Per pickup zone: trips, long trips (at or above the table-wide exact percentile) and their share.

    The threshold is computed once over the whole table; the counts are one
    hash aggregate, so a zone with a third of all pickups is combined per task.
    """
    t = trips(spark, sf_dir)
    threshold = percentile.exact_percentile(t, "trip_distance", p).value
    long_trip = F.col("trip_distance") >= F.lit(threshold) if threshold is not None else F.lit(False)
    return (t.groupBy("pulocationid")
            .agg(F.count(F.lit(1)).alias("trips"), F.count(F.when(long_trip, True)).alias("long_trips"),
                 F.max("trip_distance").alias("longest"))
            .withColumn("long_share", F.col("long_trips") / F.col("trips")))


LONG_TRIPS_BY_ZONE_SQL = """
WITH t AS (SELECT quantile_cont(trip_distance, 0.9) AS q FROM taxi_trips)
SELECT pulocationid, count(*) AS trips, count(*) FILTER (WHERE trip_distance >= (SELECT q FROM t)) AS long_trips,
       max(trip_distance) AS longest,
       count(*) FILTER (WHERE trip_distance >= (SELECT q FROM t)) / count(*) AS long_share
FROM taxi_trips GROUP BY pulocationid
"""
