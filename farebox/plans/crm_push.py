"""Trips pushed to the CRM under an ID made from their own values.

Trips have no key, and the same trip can be filed in several months. Its external ID is
a digest of its values, so any run gives the same trip the same ID: pushing a day again
adds nothing, and after months are reloaded with corrections the CRM and the trip table
can be compared without a record of what was sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.functions.fingerprints import content_id
from farebox.functions.time_bucket import wall_clock
from farebox.plans.exports import PART, create_target, replace_months
from farebox.schema import CRM_DAY, TRIPS

EXTERNAL_ID = "external_id"
VALUES = [name for name, _ in TRIPS.data_columns]
RECORD = [EXTERNAL_ID, CRM_DAY, *VALUES]


def _record(rows: DataFrame) -> DataFrame:
    """Trip values with their external ID and pickup day."""
    return rows.withColumn(EXTERNAL_ID, content_id(rows, VALUES)).withColumn(CRM_DAY, F.to_date(TRIPS.time_column))


def crm_records(trips: DataFrame) -> DataFrame:
    """One record per distinct trip; rows without pickup time belong to no day and have none.

    Repeats are dropped by a hash aggregate with a step before the shuffle, so many
    copies of one trip cost one row per task.
    """
    return _record(trips.where(F.col(TRIPS.time_column).isNotNull()).select(*VALUES).distinct()).select(*RECORD)


def _sides(trips: DataFrame, records: DataFrame) -> DataFrame:
    """Every distinct trip of either side, and whether the trips (``ours``) and the records (``theirs``) have it.

    Both sides are reduced in one aggregate over the trips' values, with a step before
    the shuffle; no join is needed, and no ID is moved.
    """
    ours = trips.where(F.col(TRIPS.time_column).isNotNull()).select(*VALUES, F.lit(1).alias("ours"), F.lit(0).alias("theirs"))
    both = ours.union(records.select(*VALUES, F.lit(0), F.lit(1)))
    return both.groupBy(*VALUES).agg(F.max("ours").alias("ours"), F.max("theirs").alias("theirs"))


def create_crm_table(spark: SparkSession, trips: DataFrame, name: str) -> None:
    """An empty CRM table for trips of this layout, partitioned by pickup month."""
    create_target(spark, crm_records(trips.limit(0)), name)


def new_records(trips: DataFrame, held: DataFrame) -> DataFrame:
    """The records of trips that ``held`` lacks, brought together by pickup month.

    IDs hardly compress, so they are made after the rows have moved.
    """
    new = _sides(trips, held).where("theirs = 0").select(*VALUES, F.trunc(TRIPS.time_column, "month").alias(PART))
    return _record(new.hint("rebalance", PART)).select(*RECORD, PART)


def push_days(spark: SparkSession, trips: DataFrame, crm_table: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> int:
    """Add the trips picked up from ``first_day`` to ``last_day`` that the CRM lacks; returns how many.

    Without bounds, every day is pushed. Both sides are cut to the days asked for.
    """
    held = spark.table(crm_table)
    pickup, midnight = F.col(TRIPS.time_column), dt.time(0)
    if first_day is not None:
        trips = trips.where(pickup >= wall_clock(dt.datetime.combine(first_day, midnight)))
        held = held.where((F.col(PART) >= F.lit(first_day.replace(day=1))) & (F.col(CRM_DAY) >= F.lit(first_day)))
    if last_day is not None:
        trips = trips.where(pickup < wall_clock(dt.datetime.combine(last_day + dt.timedelta(days=1), midnight)))
        held = held.where((F.col(PART) <= F.lit(last_day)) & (F.col(CRM_DAY) <= F.lit(last_day)))
    pushed = Observation("pushed")
    new_records(trips, held).observe(pushed, F.count(F.lit(1)).alias("rows")).write.insertInto(crm_table)
    return int(pushed.get["rows"])


def crm_changes(trips: DataFrame, records: DataFrame) -> DataFrame:
    """What the CRM needs to hold exactly the table's trips: ``action`` (insert or delete) and the record."""
    action = F.when(F.col("ours") == 1, "insert").otherwise("delete").alias("action")
    return _record(_sides(trips, records).where("ours <> theirs")).select(action, *RECORD)


def apply_changes(spark: SparkSession, crm_table: str, changes: DataFrame) -> int:
    """Write the changes to the CRM table, rewriting only the pickup months they fall in.

    ``changes`` must not be a plan over the table itself: checkpoint it first. Returns
    the number of months written.
    """
    touched = {r[0] for r in changes.select(F.trunc(CRM_DAY, "month")).distinct().collect()}  # a month each
    if touched:
        held = spark.table(crm_table).where(F.col(PART).isin(sorted(touched)))
        kept = _sides(held, changes.where("action = 'delete'")).where("theirs = 0").select(*VALUES)
        replace_months(spark, crm_table, _record(kept).select(*RECORD).union(changes.where("action = 'insert'").select(*RECORD)), touched)
    return len(touched)
