"""Batch quality: rows filed in another month's file, missing times, repeats.

Nothing here removes rows; these reports describe what a load would keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.labels import batch_label, label_month_start
from farebox.schema import TRIPS


def _outside_label_month(ts: str, label: str):
    return F.col(ts).isNotNull() & (F.trunc(F.to_date(F.col(ts)), "month") != label_month_start(F.col(label)))


def tag_with_label(df: DataFrame, source_file: str = "source_file", label_column: str = TRIPS.label_column) -> DataFrame:
    """Add the file's ``YY-MM`` label as the last column, keeping an existing one."""
    if label_column in df.columns:
        return df
    return df.withColumn(label_column, batch_label(F.col(source_file)))


def mislabelled_rows(trips: DataFrame, time_column: str = TRIPS.time_column,
                     label_column: str = TRIPS.label_column) -> DataFrame:
    """Rows whose pickup month differs from their file's month, plus ``pickup_month``."""
    return (trips.where(_outside_label_month(time_column, label_column))
            .withColumn("pickup_month", F.trunc(F.to_date(F.col(time_column)), "month")))


def batch_quality_summary(trips: DataFrame, time_column: str = TRIPS.time_column,
                          label_column: str = TRIPS.label_column) -> DataFrame:
    """Per label: rows, rows outside the label's month, NULL times, repeats, time range.

    The counts and the time range are one aggregate per label (a row per label
    per task crosses the shuffle).  Repeats are counted on the label and a 128-bit
    fingerprint of the row, two hashes over all columns and over which of them are
    NULL, so no whole row is shuffled; every aggregate combines map-side, so a third
    of all rows being copies of one row costs one entry per task.
    """
    cols = [F.col(f"`{c}`") for c in trips.columns]
    nulls = [c.isNull() for c in cols]
    ts = F.col(time_column)
    stats = trips.groupBy(label_column).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(_outside_label_month(time_column, label_column), True)).alias("outside_month_rows"),
        F.count(F.when(ts.isNull(), True)).alias("null_pickup_rows"),
        F.min(ts).alias("min_pickup"), F.max(ts).alias("max_pickup"))
    printed = trips.select(label_column, F.xxhash64(*cols, *nulls).alias("_h1"), F.xxhash64(F.lit("farebox"), *nulls, *cols).alias("_h2"))
    repeats = (printed.groupBy(label_column, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_c"))
               .groupBy(label_column).agg(F.sum(F.col("_c") - 1).alias("_rep")))
    joined = stats.join(repeats, stats[label_column].eqNullSafe(repeats[label_column]), "left")
    return joined.select(
        stats[label_column].alias(label_column),
        *[F.col(c).cast("bigint").alias(c) for c in ("row_count", "outside_month_rows", "null_pickup_rows")],
        F.coalesce(F.col("_rep"), F.lit(0)).cast("bigint").alias("repeated_rows"), "min_pickup", "max_pickup")
