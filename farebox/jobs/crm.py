"""CRM exports: the daily extract, the latest delta per external ID, upserts and backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs.inputs import LABEL_SQL, labelled_trips, read, trips
from farebox.operators.delivery import delivery_by_day, export_outcomes
from farebox.operators.latest import latest_per_key
from farebox.plans import crm_push, exports
from farebox.schema import CRM_KEY, CRM_VERSION
from farebox.session import new_run

CRM_COLUMNS = ["trip_ref", "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pickup_day",
               "pulocationid", "dolocationid", "passenger_count", "trip_distance", "payment_type",
               "fare_amount", "total_amount", "note", "synced_at"]
_PAYLOAD = CRM_COLUMNS[1:-1]


def daily_trip_extract(spark: SparkSession, sf_dir: str, day: dt.date = dt.date(2023, 3, 15)) -> DataFrame:
    """One day's trips written to the day-partitioned export; that day's rows."""
    run = new_run(spark, "daily_extract")
    return exports.daily_extract(spark, labelled_trips(spark, sf_dir), day, run.table("daily_trip_export"))


DAILY_TRIP_EXTRACT_SQL = f"""
SELECT *, {LABEL_SQL} AS filename, DATE '2023-03-15' AS export_day FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-03-15 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2023-03-16 00:00:00'
"""


def latest_export_per_ref(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The export deltas reduced to the latest version per external trip ID."""
    return latest_per_key(read(spark, sf_dir, "trip_exports"), CRM_KEY, CRM_VERSION)


def _latest_sql(where: str = "") -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in _PAYLOAD)
    return (f"SELECT * FROM trip_exports {where} "
            f"QUALIFY row_number() OVER (PARTITION BY trip_ref ORDER BY exported_at DESC, {order}) = 1")


LATEST_EXPORT_PER_REF_SQL = _latest_sql()
"""Ties on ``exported_at`` are broken by the other columns, largest first, as the job does."""


def _upsert_sql(where: str = "") -> str:
    return f"""
WITH w AS ({_latest_sql(where)})
SELECT trip_ref, {", ".join(_PAYLOAD)}, exported_at AS synced_at FROM w
UNION ALL
SELECT * FROM crm_trips WHERE trip_ref NOT IN (SELECT trip_ref FROM w)
"""


def _crm_target(spark: SparkSession, sf_dir: str, job: str) -> str:
    run = new_run(spark, job)
    table = run.table("crm_trips")
    exports.create_target(spark, read(spark, sf_dir, "crm_trips"), table)
    return table


def crm_upsert_by_ref(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every export delta to a copy of the CRM records by external ID."""
    table = _crm_target(spark, sf_dir, "crm_upsert")
    exports.upsert_table(spark, table, read(spark, sf_dir, "trip_exports"))
    return exports.read_target(spark, table, CRM_COLUMNS)


CRM_UPSERT_BY_REF_SQL = _upsert_sql()


def crm_backfill_range(spark: SparkSession, sf_dir: str, first_day: dt.date = dt.date(2022, 6, 1),
                       last_day: dt.date = dt.date(2022, 6, 30)) -> DataFrame:
    """Re-send the deltas of a range of pickup days into a copy of the CRM records."""
    table = _crm_target(spark, sf_dir, "crm_backfill")
    exports.backfill_range(spark, table, read(spark, sf_dir, "trip_exports"), first_day, last_day)
    return exports.read_target(spark, table, CRM_COLUMNS)


CRM_BACKFILL_RANGE_SQL = _upsert_sql("WHERE pickup_day BETWEEN DATE '2022-06-01' AND DATE '2022-06-30'")


def crm_push_trips(spark: SparkSession, sf_dir: str, first_day: dt.date = dt.date(2022, 6, 1),
                   last_day: dt.date = dt.date(2022, 6, 30)) -> DataFrame:
    """Push every pickup day to a new CRM table, then a range of days again; the CRM's records."""
    rows = trips(spark, sf_dir)
    table = new_run(spark, "crm_push").table("crm_trip_records")
    crm_push.create_crm_table(spark, rows, table)
    crm_push.push_days(spark, rows, table)
    crm_push.push_days(spark, rows, table, first_day, last_day)
    return exports.read_target(spark, table, crm_push.RECORD)


PUSHED_RECORDS_SQL = f"""
SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, {", ".join(crm_push.VALUES)}
FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL
"""
"""The pushed records without their external IDs, which are digests of the other columns."""


def crm_delivery_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per export day: rows and trips sent, and how many are missing, stale or delivered in the CRM."""
    return delivery_by_day(export_outcomes(read(spark, sf_dir, "trip_exports"), read(spark, sf_dir, "crm_trips")))


CRM_DELIVERY_MONITOR_SQL = """
WITH s AS (SELECT CAST(exported_at AS DATE) AS d, trip_ref, count(*) AS n, max(exported_at) AS latest FROM trip_exports GROUP BY ALL),
o AS (SELECT d, n, c.synced_at, latest, s.trip_ref FROM s LEFT JOIN crm_trips c ON c.trip_ref = s.trip_ref),
days AS (SELECT CAST(unnest(generate_series(min(d)::TIMESTAMP, max(d)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS export_day FROM s)
SELECT export_day, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_sent, count(o.trip_ref) AS refs_sent,
       count(o.trip_ref) FILTER (synced_at IS NULL) AS refs_missing,
       count(o.trip_ref) FILTER (synced_at < latest) AS refs_stale,
       count(o.trip_ref) FILTER (synced_at >= latest) AS refs_delivered
FROM days LEFT JOIN o ON o.d = export_day GROUP BY export_day
"""
