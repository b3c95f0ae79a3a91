"""The whole monthly run: create, load, cluster, and bring the rollup up to date.

``run_pipeline`` creates the typed trip table if absent, loads the months of a
year range (Skip or Replace), brings the read copies and the stored pickup rollup up
to date from the changed batches only, and returns the per-month report together with
the run's duration.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.ingest import LoadResult, ensure_table, load_months
from farebox.plans.read_copies import refresh_read_copies
from farebox.plans.rollups import refresh_rollup
from farebox.schema import ROLLUP_TABLE, TRIPS
from farebox.tables.layout import TRIP_KEY_SETS, copy_name

log = logging.getLogger(__name__)


@dataclass
class PipelineResult:
    report: DataFrame
    seconds: float
    load: LoadResult
    copies: list[str]
    rollup_changes: dict


def run_pipeline(spark: SparkSession, database: str, candidates: DataFrame, listing: DataFrame, start_year: int,
                 end_year: int, method: str = "skip", *, cluster: bool = True,
                 table_name: str = TRIPS.name, rollup_name: str = ROLLUP_TABLE) -> PipelineResult:
    """Run one load of ``start_year..end_year`` into ``database``."""
    t0 = time.time()
    table = f"{database}.{table_name}"
    ensure_table(spark, table)
    load = load_months(spark, table, candidates, listing, start_year, end_year, method)
    copies: list[str] = []
    if cluster:
        refresh_read_copies(spark, table)
        copies = [copy_name(table, keys) for keys in TRIP_KEY_SETS]
    changes = refresh_rollup(spark, table, f"{database}.{rollup_name}")
    seconds = time.time() - t0
    log.info("run %s..%s finished in %.1f s", start_year, end_year, seconds)
    return PipelineResult(load.report, seconds, load, copies, changes)
