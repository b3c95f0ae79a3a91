"""An exact percentile that stays current as batches are appended, replaced and deleted.

Each batch's values are stored as counts per value, made once from that batch's one
column. Counts of several batches simply add up, so the percentile of the whole table
comes from them, and unchanged batches are not read again. All of it is in tables, so
another session can go on from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.percentile import at_or_above, percentile_of_counts
from farebox.plans.rollups import changed_rows
from farebox.schema import TRIPS
from farebox.tables.commits import DYNAMIC_OVERWRITE, changes_since, drop_batches, settle

LABEL = TRIPS.label_column


@dataclass(frozen=True)
class Bound:
    """The percentile, the table's rows, and how many are at or above it."""

    value: float | None
    row_count: int
    rows_above: int


def refresh_counts(spark: SparkSession, table: str, column: str) -> str:
    """Bring the stored counts of ``column`` up to date; returns their table's name."""
    name = f"{table}_{column}_counts"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (value double, n bigint, `{LABEL}` string) USING parquet "
              f"PARTITIONED BY (`{LABEL}`) {DYNAMIC_OVERWRITE}")
    ledger = f"{name}_sources"
    changes = changes_since(spark, table, ledger, LABEL)
    drop_batches(spark, name, changes.changed + changes.removed, LABEL)
    if changes.changed:
        values = changed_rows(spark, table, changes.changed).groupBy(F.col(column).cast("double").alias("value"), LABEL)
        values.agg(F.count(F.lit(1)).alias("n")).select("value", "n", LABEL).hint("rebalance", LABEL).write.insertInto(name)
    settle(spark, ledger, changes, LABEL)
    return name


def current_bound(spark: SparkSession, table: str, column: str, p: float = 0.9) -> Bound:
    """The exact percentile of ``column`` over the whole table as it is now; NULLs have no rank."""
    counts = spark.table(refresh_counts(spark, table, column))
    value = percentile_of_counts(counts, "value", "n", p).value
    above = F.sum(F.when(F.col("value") >= F.lit(value), F.col("n")))
    rows, long = counts.agg(F.sum("n"), above).first()
    return Bound(value, int(rows or 0), int(long or 0))


def rows_above(spark: SparkSession, table: str, column: str, p: float = 0.9) -> DataFrame:
    """The rows at or above the present percentile; the bound reaches the scan."""
    return at_or_above(spark.table(table), column, current_bound(spark, table, column, p).value)
