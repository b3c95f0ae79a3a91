"""Repair of a trip table that an interrupted or repeated load left damaged.

``repair_table`` compares every month's batch with its file, row by row but by
fingerprints only, and reloads exactly the months that differ. New rows are written
before old ones go, so a month keeps its rows if its reload fails.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.reconcile import bag_difference
from farebox.plans.rollups import refresh_rollup
from farebox.schema import TRIPS, TableSpec
from farebox.sources.trip_files import SOURCE_FILE, file_report, guarded, restrict_to
from farebox.tables.catalog import replace_batches

log = logging.getLogger(__name__)

REPAIR_REPORT = "filename string, status string, missing_rows bigint, surplus_rows bigint, row_count bigint"


def damaged_batches(table: DataFrame, candidates: DataFrame, labels: list[str], spec: TableSpec = TRIPS) -> dict[str, tuple[int, int]]:
    """Of the given labels, those whose batch differs from its file: rows missing and surplus."""
    label = spec.label_column
    found = bag_difference(restrict_to(candidates, label, labels), restrict_to(table, label, labels), label, [c for c, _ in spec.data_columns])
    return {r[label]: (r["missing_rows"], r["surplus_rows"]) for r in found.where("missing_rows > 0 or surplus_rows > 0").collect()}


def repair_table(spark: SparkSession, table: str, candidates: DataFrame, rollup_table: str | None = None, spec: TableSpec = TRIPS) -> DataFrame:
    """Make each valid file's batch equal to its file; one row per file with what was wrong.

    ``candidates`` holds the conformed rows of the monthly files (see
    ``sources.trip_files``), one file per label. ``status`` is ``rejected`` (the file
    breaks the declared schema; its batch is left alone), ``intact`` or ``repaired``.
    ``row_count`` is the batch's size afterwards. Batches without a file stay as they
    are. With ``rollup_table``, the stored rollup follows the repaired months.
    """
    label = spec.label_column
    files = file_report(candidates, spec).where(f"{label} is not null").collect()  # one row per monthly file
    valid = {r[label]: r for r in files if r["status"] == "valid"}
    damaged = damaged_batches(spark.table(table), candidates, sorted(valid), spec)
    if damaged:
        log.info("reloading %s", ", ".join(sorted(damaged)))
        names = [valid[x][SOURCE_FILE] for x in damaged]
        replace_batches(guarded(restrict_to(candidates, SOURCE_FILE, names)).select(*spec.names), table, spec, sorted(damaged))
    if rollup_table:
        refresh_rollup(spark, table, rollup_table)
    rejected = [r[label] for r in files if r["status"] != "valid"]
    kept = {r[label]: r["count"] for r in restrict_to(spark.table(table), label, rejected).groupBy(label).count().collect()}
    rows = []
    for r in files:
        status = "rejected" if r["status"] != "valid" else "repaired" if r[label] in damaged else "intact"
        count = kept.get(r[label], 0) if status == "rejected" else r["row_count"]
        rows.append((r[label], status, *damaged.get(r[label], (0, 0)), count))
    return spark.createDataFrame(rows, REPAIR_REPORT)
