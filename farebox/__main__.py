"""Run one job from the command line.

    python -m farebox JOB TABLE_DIR [--out PATH] [--show N] [--master URL]

``TABLE_DIR`` holds the tables as Parquet (``taxi_trips.parquet`` and so on).
With ``--out`` the result is written there as Parquet (replacing it); otherwise
``--show`` rows are printed.  ``python -m farebox --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from farebox.jobs import batches, crm, layouts, loads, long_trips, quality, reads, rollups, staged

JOBS = {f.__name__: f for f in [
    long_trips.long_trips_p90, long_trips.long_trips_first_1000, long_trips.distance_percentile,
    long_trips.approx_distance_percentile, long_trips.events_above_p90_value, long_trips.full_history_long_trips,
    long_trips.long_trips_by_zone, reads.preview_rows, reads.run_sql_statement, reads.time_range_read,
    reads.batch_label_from_name, reads.tag_rows_with_label, batches.loaded_batches, batches.pending_batches,
    batches.batches_to_replace, quality.batch_quality_summary, quality.mislabelled_rows,
    quality.batch_validation_report, quality.conform_trip_schema, staged.staged_csv_load_report,
    staged.load_staged_csv, staged.export_batch_csv, rollups.daily_pickup_rollup, rollups.weekly_pickup_rollup,
    rollups.quarter_hour_pickup_rollup, rollups.full_history_pickup_rollup, rollups.events_daily_rollup, rollups.zone_pair_daily_trips,
    rollups.materialize_pickup_rollup, layouts.partition_by_week, layouts.cluster_trip_table,
    loads.load_year_range, loads.load_from_store, loads.scheduled_update, loads.query_loaded_tables, crm.daily_trip_extract, crm.latest_export_per_ref, crm.crm_upsert_by_ref,
    crm.crm_backfill_range, crm.crm_push_trips, crm.crm_delivery_monitor]}


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="python -m farebox", description="Run one farebox job over a table folder.")
    ap.add_argument("job", nargs="?", help="job name (see --list)")
    ap.add_argument("table_dir", nargs="?", help="folder holding the tables as Parquet")
    ap.add_argument("--out", help="write the result here as Parquet")
    ap.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    ap.add_argument("--master", default=None, help="Spark master; default: the environment's")
    ap.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.table_dir:
        ap.error(f"unknown job {args.job!r} or missing table folder")
    from pyspark.sql import SparkSession

    from farebox.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = JOBS[args.job](spark, args.table_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
