"""Upkeep of a trip table's read copies after batches were appended, replaced or deleted.

The clustered copies are partitioned by label, and the time-chunked copy by label and
chunk. Late rows spread a month over several chunks, and its partitions tell which, so
only changed batches are read and only their own files are written or dropped. The trip
table keeps each batch's rows together, so they are sorted where they are read: no copy
needs a shuffle. A few batches at a time are a read of their own, so that what one task
sorts follows the size of a batch, not that of the table, and fits in its memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time_bucket import time_bucket
from farebox.plans.rollups import changed_rows
from farebox.schema import TRIPS
from farebox.tables.commits import DYNAMIC_OVERWRITE, changes_since, drop_batches, settle
from farebox.tables.layout import CHUNK, TRIP_KEY_SETS, add_clustered, copy_name, create_clustered

LABEL, TIME = TRIPS.label_column, TRIPS.time_column


def chunked_name(table: str) -> str:
    """The time-chunked copy of ``table``, which ``read_time_range`` reads."""
    return f"{table}_by_time"


def _drop_chunks(spark: SparkSession, name: str, labels: Sequence[str | None]) -> None:
    """Drop these labels' partitions in every chunk; the catalog lists them, so no row is read."""
    null = "__HIVE_DEFAULT_PARTITION__"
    held = [dict(part.split("=", 1) for part in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    gone = [p for p in held if (None if p[LABEL] == null else p[LABEL]) in labels]
    value = lambda v: "NULL" if v == null else "'" + v.replace("%3A", ":") + "'"
    if gone:
        specs = ", ".join(f"PARTITION (`{LABEL}` = {value(p[LABEL])}, `{CHUNK}` = {value(p[CHUNK])})" for p in gone)
        spark.sql(f"ALTER TABLE {name} DROP {specs}")


BATCHES_PER_READ = 4


def _few_at_a_time(spark: SparkSession, table: str, labels: Sequence[str | None]) -> DataFrame:
    """The rows of these batches, read in groups that share no task.

    Spark deals a read out by its total size, up to 128 MB of files a task. A few bytes a row
    in Parquet are some 200 in a sort, so tasks that large would spill all they read.
    """
    groups = [list(labels[i:i + BATCHES_PER_READ]) for i in range(0, len(labels), BATCHES_PER_READ)]
    return reduce(DataFrame.union, (changed_rows(spark, table, group) for group in groups))


def refresh_read_copies(spark: SparkSession, table: str, key_sets: Sequence[Sequence[str]] = TRIP_KEY_SETS,
                        width: str | dt.timedelta = "7 days", *, files_per_copy: int | None = None) -> dict[str, list[str]]:
    """Create the copies of ``table``, or bring them up to date; returns the batches changed and removed.

    A refresh that stops part way leaves its batches off the ledger, so the next one does
    them again. While it runs, the copies may lack the changed batches.
    """
    ledger, chunked = f"{table}_copied", chunked_name(table)
    columns = spark.table(table)
    for keys in key_sets:
        create_clustered(spark, columns, copy_name(table, keys), keys, LABEL)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema if f.name != LABEL)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {chunked} ({cols}, `{LABEL}` string, `{CHUNK}` timestamp_ntz) "
              f"USING parquet PARTITIONED BY (`{LABEL}`, `{CHUNK}`) {DYNAMIC_OVERWRITE}")
    changes = changes_since(spark, table, ledger, LABEL)
    stale = changes.changed + changes.removed
    if stale:
        for keys in key_sets:
            drop_batches(spark, copy_name(table, keys), stale, LABEL)
        _drop_chunks(spark, chunked, stale)
    if changes.changed:
        rows = _few_at_a_time(spark, table, changes.changed)
        for keys in key_sets:
            add_clustered(rows, copy_name(table, keys), keys, LABEL, TIME, files_per_copy, by_label=True)
        out = rows.withColumn(CHUNK, time_bucket(F.col(TIME), width))
        out.sortWithinPartitions(LABEL, CHUNK, TIME).select(*spark.table(chunked).columns).write.insertInto(chunked)
    settle(spark, ledger, changes, LABEL)
    return {"changed": changes.changed, "removed": changes.removed}
