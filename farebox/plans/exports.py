"""Exports to the CRM: the daily extract, upserts by external ID and backfills.

``daily_extract`` writes one day's trips into an output partitioned by export
day, replacing only that day's partition.

``upsert_table`` applies a delta of versioned records to a target table keyed by
an external ID, so a resend never creates duplicates.  The target is partitioned
by month: only the months the delta touches (where its winners land and where
their keys sat before) are read, merged in one aggregate, checkpointed to cut
lineage, and swapped in with a dynamic partition overwrite; a month left empty
is dropped.
``backfill_range`` is the same upsert restricted to a range of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.functions.labels import batch_label
from farebox.functions.time_bucket import wall_clock
from farebox.operators.latest import latest_per_key, merge_by_key
from farebox.schema import CRM_DAY, CRM_KEY, CRM_SYNCED, CRM_VERSION, TRIPS
from farebox.session import checkpointed
from farebox.tables.catalog import DYNAMIC_OVERWRITE, overwrite_partitions

EXPORT_DAY = "export_day"


def _sql_cols(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def daily_extract(spark: SparkSession, trips: DataFrame, day: dt.date, out_table: str,
                  time_column: str = TRIPS.time_column) -> DataFrame:
    """Write the trips picked up on ``day`` (half-open, wall clock) and return them.

    Adds ``filename`` (the label of the row's file) and ``export_day``.  The
    output table is partitioned by ``export_day``; a rerun replaces that day
    only, and a day without trips leaves its partition empty.
    """
    start = dt.datetime.combine(day, dt.time(0))
    t = F.col(time_column)
    rows = trips.where((t >= wall_clock(start)) & (t < wall_clock(start + dt.timedelta(days=1))))
    if TRIPS.label_column not in rows.columns:
        rows = rows.withColumn(TRIPS.label_column, batch_label(F.col("source_file")))
    rows = rows.withColumn(EXPORT_DAY, F.lit(day))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {out_table} ({_sql_cols(rows)}) USING parquet PARTITIONED BY ({EXPORT_DAY}) {DYNAMIC_OVERWRITE}")
    obs = Observation("extract")
    overwrite_partitions(rows.observe(obs, F.count(F.lit(1)).alias("rows")), out_table)
    if obs.get["rows"] == 0:
        spark.sql(f"ALTER TABLE {out_table} DROP IF EXISTS PARTITION ({EXPORT_DAY} = DATE'{day.isoformat()}')")
    return spark.table(out_table).where(F.col(EXPORT_DAY) == F.lit(day))


PART = "pickup_month"
"""The target's partition: the month of the record's day, so a daily delta rewrites few partitions."""


def _month(day_column: str):
    return F.trunc(F.col(day_column), "month")


def create_target(spark: SparkSession, source: DataFrame, name: str, day_column: str = CRM_DAY) -> None:
    """Store ``source`` as the target table, partitioned by the month of ``day_column``."""
    rows = source.withColumn(PART, _month(day_column))
    options = "OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd')"  # halves the digests among the IDs
    spark.sql(f"CREATE TABLE {name} ({_sql_cols(rows)}) USING parquet PARTITIONED BY ({PART}) {options}")
    rows.hint("rebalance", PART).write.insertInto(name)


def read_target(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """The target table in the record layout's column order."""
    return spark.table(name).select(*columns)


def upsert_table(spark: SparkSession, target_table: str, delta: DataFrame, *, key: str = CRM_KEY,
                 version: str = CRM_VERSION, synced: str = CRM_SYNCED, day_column: str = CRM_DAY) -> dict:
    """Insert or update ``target_table`` from ``delta`` by ``key``; idempotent.

    The delta is reduced to its latest version per key first; each winner
    replaces the target's row, with ``synced`` set to its version.  Only the
    months where winners land or where their keys sat before are rewritten.
    """
    target = spark.table(target_table)
    cols = [c for c in target.columns if c != PART]
    winners = checkpointed(latest_per_key(delta, key, version))
    new_months = {r[0] for r in winners.select(_month(day_column)).distinct().collect()}
    old_months = {r[0] for r in target.join(winners.select(key), key, "left_semi").select(PART).distinct().collect()}
    touched = new_months | old_months
    if not touched:
        return {"months": [], "rows": 0}
    months = sorted(m for m in touched if m is not None)
    in_scope = F.col(PART).isin(months) if months else F.lit(False)
    if None in touched:
        in_scope = in_scope | F.col(PART).isNull()  # records without a day sit in the default partition
    merged = replace_months(spark, target_table, merge_by_key(target.where(in_scope), winners, key, version, synced, columns=cols), touched, day_column)
    return {"months": sorted(m for m in touched if m is not None), "rows": merged.count()}


def replace_months(spark: SparkSession, target_table: str, rows: DataFrame, touched: set, day_column: str = CRM_DAY) -> DataFrame:
    """Swap in ``rows`` for all that the target holds in the ``touched`` months; returns them."""
    target = spark.table(target_table)
    # Checkpointed: the overwrite below replaces the very partitions this reads.
    merged = checkpointed(rows.withColumn(PART, _month(day_column)))
    out_months = {r[0] for r in merged.select(PART).distinct().collect()}
    overwrite_partitions(merged.select(*target.columns), target_table)
    emptied = touched - out_months
    if emptied:
        specs = ", ".join(f"PARTITION ({PART} = " + ("NULL" if m is None else f"DATE'{m.isoformat()}'") + ")"
                          for m in sorted(emptied, key=lambda m: (m is None, m)))
        spark.sql(f"ALTER TABLE {target_table} DROP IF EXISTS {specs}")
    return merged


def backfill_range(spark: SparkSession, target_table: str, delta: DataFrame, first_day: dt.date, last_day: dt.date,
                   *, day_column: str = CRM_DAY, **kw) -> dict:
    """Re-apply the delta rows whose day lies in ``[first_day, last_day]``."""
    in_range = delta.where(F.col(day_column).between(F.lit(first_day), F.lit(last_day)))
    return upsert_table(spark, target_table, in_range, day_column=day_column, **kw)
