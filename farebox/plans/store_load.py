"""Load months straight from the file store: fetch, check, load, cluster and roll up.

Only months that the run may load are fetched, each into a place of its own. A month
whose transfer breaks off is reported as failed and loads nothing; the next run fetches
it again.
"""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.ingest import ensure_table
from farebox.plans.pipeline import PipelineResult, run_pipeline
from farebox.schema import TRIPS
from farebox.sources.manifest import month_manifest
from farebox.sources.staging import stage_sources
from farebox.sources.trip_files import ROW_OK, SOURCE_FILE, read_trip_files
from farebox.tables.catalog import stored_labels

log = logging.getLogger(__name__)

LISTING = "file_name string, size_bytes bigint, url string"


def load_from_store(spark: SparkSession, database: str, listing: DataFrame, staging_dir: str, start_year: int, end_year: int, method: str = "skip", *, cluster: bool = True) -> PipelineResult:
    """Fetch and load the months of a year range; the result of ``run_pipeline``.

    ``listing`` is the store's object listing (``file_name``, ``size_bytes``, ``url``).
    Its report has a further status, ``failed``, for months that could not be fetched.
    """
    table = f"{database}.{TRIPS.name}"
    ensure_table(spark, table)
    manifest = month_manifest(spark, start_year, end_year)
    if method == "skip":
        manifest = manifest.where(~F.col("filename").isin(sorted(stored_labels(spark, table))))
    months = stage_sources(manifest, listing, staging_dir).collect()  # 12 rows a year
    fetched = [m for m in months if m["status"] == "available"]
    failed = [m["filename"] for m in months if m["status"] == "failed"]
    for m in months:
        if m["status"] == "failed":
            log.warning("could not fetch %s: %s", m["file_name"], m["error"])
    if fetched:
        candidates = read_trip_files(spark, [m["staged_path"] for m in fetched])
    else:
        candidates = spark.createDataFrame([], f"{TRIPS.ddl()}, {SOURCE_FILE} string, {ROW_OK} boolean")
    arrived = spark.createDataFrame([(m["file_name"], m["bytes"], m["staged_path"]) for m in fetched], LISTING)
    result = run_pipeline(spark, database, candidates, arrived, start_year, end_year, method, cluster=cluster)
    status = F.when(F.col("filename").isin(failed), "failed").otherwise(F.col("status"))
    return dataclasses.replace(result, report=result.report.withColumn("status", status))
