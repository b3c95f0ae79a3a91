"""Repeatable monthly loads into the label-partitioned trip table.

A run plans from the month manifest, reads the set of loaded labels once, asks
the store's listing which months can be fetched, checks each fetched file
against the declared schema (one aggregate over all files), and writes every
valid file in a single partitioned write:

* ``skip`` writes only months whose label is not loaded, so a rerun changes
  nothing and an interrupted run resumes where it stopped.  Each month's files are
  swapped in together, over whatever an interrupted commit left in its partition;
* ``replace`` rewrites the partitions of every fetched, valid month with a
  dynamic overwrite (new rows land before old ones go), removes a batch whose
  file is empty, and keeps the old rows of a missing or rejected month.

Only the manifest-sized plan and report pass through the driver.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.labels import check_label
from farebox.operators.batches import batch_row_counts
from farebox.schema import TRIPS, TableSpec
from farebox.sources.manifest import month_manifest
from farebox.sources.staging import availability
from farebox.sources.trip_files import SOURCE_FILE, file_report, guarded, restrict_to
from farebox.tables.catalog import append_rows, create_table, delete_batch, replace_batches, stored_labels

log = logging.getLogger(__name__)

SKIP_REPORT = "filename string, status string, row_count bigint"
REPLACE_REPORT = "filename string, status string, rows_before bigint, rows_after bigint"


@dataclass
class LoadResult:
    report: DataFrame
    seconds: float
    rejected: list[str]
    written_rows: int


def _plan(spark: SparkSession, table: str, listing: DataFrame, start_year: int, end_year: int):
    manifest = month_manifest(spark, start_year, end_year)
    loaded = stored_labels(spark, table)  # once, before anything is fetched; from the commit records
    months = availability(manifest, listing).orderBy("filename").collect()
    return months, loaded


def _check_files(candidates: DataFrame, names: list[str], spec: TableSpec):
    scoped = restrict_to(candidates, SOURCE_FILE, names)
    per_file = {r[SOURCE_FILE]: r for r in file_report(scoped, spec).collect()}
    return scoped, per_file


def load_months(spark: SparkSession, table: str, candidates: DataFrame, listing: DataFrame,
                start_year: int, end_year: int, method: str = "skip", spec: TableSpec = TRIPS) -> LoadResult:
    """Load the months of a year range from ``candidates`` into ``table``.

    ``candidates`` holds the conformed rows of every file the store could hand
    out, with ``source_file`` and ``_row_ok`` (see ``sources.trip_files``);
    ``listing`` is the store's object listing (file_name, size_bytes, url).
    """
    if method not in ("skip", "replace"):
        raise ValueError(f"unknown load method {method!r}")
    t0 = time.time()
    months, loaded = _plan(spark, table, listing, start_year, end_year)
    wanted = [m for m in months if method == "replace" or m["filename"] not in loaded]
    fetch = [m for m in wanted if m["status"] == "available"]
    scoped, per_file = _check_files(candidates, [m["file_name"] for m in fetch], spec)
    valid = [m for m in fetch if m["file_name"] not in per_file or per_file[m["file_name"]]["status"] == "valid"]
    rejected = sorted(m["file_name"] for m in fetch if m not in valid)
    for name in rejected:
        log.warning("rejected %s: %d rows break the declared schema", name, per_file[name]["bad_rows"])
    filled = [m for m in valid if m["file_name"] in per_file]
    with_rows = [m["file_name"] for m in filled]
    rows = guarded(restrict_to(scoped, SOURCE_FILE, with_rows)).select(*spec.names)
    labels = [m["filename"] for m in months]
    before = batch_row_counts(restrict_to(spark.table(table), spec.label_column, labels)) if method == "replace" else {}
    written = 0
    if with_rows:
        try:
            written = replace_batches(rows, table, spec, [m["filename"] for m in filled])
        except Exception as exc:
            raise RuntimeError(f"writing {', '.join(with_rows)} to {table} failed") from exc
    if method == "replace":
        for m in valid:
            if m["file_name"] not in per_file and m["filename"] in before:
                delete_batch(spark, table, m["filename"], spec)  # an empty file empties its batch
        after = batch_row_counts(restrict_to(spark.table(table), spec.label_column, labels))
    report = []
    for m in months:
        label, name = m["filename"], m["file_name"]
        if m not in wanted:
            status = "skipped"
        elif m["status"] != "available":
            status = m["status"]
        elif name in rejected:
            status = "rejected"
        elif method == "replace" and label in before:
            status = "replaced"
        else:
            status = "loaded"
        if method == "skip":
            n = per_file[name]["row_count"] if status == "loaded" and name in per_file else 0
            report.append((label, status, int(n)))
        else:
            report.append((label, status, int(before.get(label, 0)), int(after.get(label, 0))))
    schema = SKIP_REPORT if method == "skip" else REPLACE_REPORT
    seconds = time.time() - t0
    log.info("loaded %s..%s (%s) in %.1f s", start_year, end_year, method, seconds)
    return LoadResult(spark.createDataFrame(report, schema), seconds, rejected, written)


def ensure_table(spark: SparkSession, table: str, spec: TableSpec = TRIPS) -> None:
    """Create the typed, label-partitioned table unless it exists."""
    create_table(spark, table, spec)


APPEND_REPORT = "filename string, row_count bigint"


def append_batch(spark: SparkSession, table: str, rows: DataFrame, label: str, spec: TableSpec = TRIPS) -> DataFrame:
    """Append one conformed batch under its label partition; one row ``(filename, row_count)``.

    A row with another label fails the write.  Nothing is deduplicated, so appending
    the same batch twice doubles it.  A failed write raises and reports nothing.
    """
    check_label(label)
    column = F.col(spec.label_column)
    other = F.raise_error(F.concat(F.lit(f"a row of batch {label} is labelled "), F.coalesce(column, F.lit("NULL"))))
    checked = rows.withColumn(spec.label_column, F.when(column == label, column).otherwise(other.cast("string")))
    try:
        n = append_rows(checked, table, spec, [label])
    except Exception as exc:
        raise RuntimeError(f"appending batch {label} to {table} failed") from exc
    return spark.createDataFrame([(label, n)], APPEND_REPORT)
