"""The regular unattended run: fetch what is new or republished in the file store, and nothing else."""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.pipeline import PipelineResult
from farebox.plans.store_load import load_from_store
from farebox.schema import TRIPS
from farebox.sources.manifest import month_manifest
from farebox.tables.commits import DYNAMIC_OVERWRITE

log = logging.getLogger(__name__)

LABEL = TRIPS.label_column


def handled_name(database: str) -> str:
    """The table that says, for each month, which version of its file was handled last."""
    return f"{database}.{TRIPS.name}_handled"


def scheduled_update(spark: SparkSession, database: str, listing: DataFrame, staging_dir: str, start_year: int, end_year: int,
                     since: dt.datetime | None = None) -> PipelineResult:
    """Load new months, reload republished ones, and bring read copies and rollup up to date.

    ``listing`` is the store's object listing (``file_name``, ``size_bytes``, ``url``,
    ``last_modified``). A month is due if its file is later than the version handled last,
    or than ``since`` where none was handled yet. The report has a row per month with its
    status (``missing``, ``unchanged``, ``failed``, ``rejected``, ``replaced`` or ``loaded``)
    and its rows before and after. A rejected file is handled until it is published again.
    A month that could not be fetched keeps its rows and stays due, and so does every due
    month if the run itself fails.
    """
    handled = handled_name(database)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {handled} (last_modified timestamp_ntz, `{LABEL}` string) USING parquet "
              f"PARTITIONED BY (`{LABEL}`) {DYNAMIC_OVERWRITE}")
    last = {r[LABEL]: r["last_modified"] for r in spark.table(handled).collect()}  # one row per month
    months = month_manifest(spark, start_year, end_year).select(LABEL, "file_name")
    stored = listing.where("size_bytes > 0").select("file_name", F.col("last_modified").cast("timestamp_ntz"))
    found = {r[LABEL]: r for r in stored.join(F.broadcast(months), "file_name").collect()}
    due = {x: r for x, r in found.items() if last.get(x, since) is None or r["last_modified"] > last.get(x, since)}
    files = [r["file_name"] for r in due.values()]
    log.info("%d of %d months are new or republished", len(due), len(found))
    result = load_from_store(spark, database, listing.where(F.col("file_name").isin(files)), staging_dir, start_year, end_year, "replace")
    status = F.when(~F.col(LABEL).isin(list(found)), "missing").when(~F.col(LABEL).isin(list(due)), "unchanged").otherwise(F.col("status"))
    report = result.report.withColumn("status", status)
    failed = {r[LABEL] for r in report.where("status = 'failed'").collect()}
    done = [F.struct(F.lit(r["last_modified"]).cast("timestamp_ntz").alias("last_modified"), F.lit(x).alias(LABEL)) for x, r in due.items() if x not in failed]
    if done:
        spark.range(0, 1, 1, 1).select(F.inline(F.array(*done))).write.mode("overwrite").insertInto(handled)
    return dataclasses.replace(result, report=report)
