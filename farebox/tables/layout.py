"""Read-optimised copies of a trip table.

``partition_by_time`` writes a copy split into fixed time chunks (7 days, aligned
to Monday, by default), sorted by time inside each chunk, and ``read_time_range``
prunes that copy to the chunks overlapping a range before filtering rows.

``cluster_copies`` writes one copy per lookup key set, partitioned by batch label, so
that a changed batch rewrites its own files only.  Within a label, the rows are split
into files by their keys and sorted, so Parquet min/max statistics skip files for range
and equality filters.  Rows that a table already keeps by label are sorted where they are
read, without moving them.  Several keys are interleaved bit by bit, so a filter on any one
of them skips files too.  Integer and text keys also get Bloom filters (Parquet writes
them where a column chunk is not wholly dictionary-encoded; a dictionary is already an
exact filter).  Rows are never changed; only their placement is.

``refresh_read_copies`` in ``farebox.plans.read_copies`` keeps both kinds up to date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time_bucket import DEFAULT_ORIGIN, bucket_start, time_bucket, wall_clock
from farebox.schema import TRIPS
from farebox.tables.commits import DYNAMIC_OVERWRITE

CHUNK = "chunk"
TRIP_KEY_SETS = (("filename",), ("trip_distance",), ("pulocationid",),
                 ("passenger_count", "fare_amount", "pulocationid"))
"""The four lookups the trip table serves: label, distance, zone, passengers-fare-zone."""


def _sql_type(df: DataFrame, c: str) -> str:
    return df.schema[c].dataType.simpleString()


def partition_by_time(spark: SparkSession, df: DataFrame, name: str, time_column: str = TRIPS.time_column,
                      width: str | dt.timedelta = "7 days", origin: dt.datetime = DEFAULT_ORIGIN) -> DataFrame:
    """Write ``df`` plus a ``chunk`` column as a table partitioned by chunk.

    A NULL time gives a NULL chunk and the row is kept.  Returns the table.
    """
    out = df.withColumn(CHUNK, time_bucket(F.col(time_column), width, origin))
    cols = ", ".join(f"`{c}` {_sql_type(out, c)}" for c in out.columns)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (`{CHUNK}`) {DYNAMIC_OVERWRITE}")
    (out.hint("rebalance", CHUNK).sortWithinPartitions(CHUNK, time_column)
     .select(*out.columns).write.insertInto(name))
    return spark.table(name)


def read_time_range(spark: SparkSession, name: str, start: dt.datetime, end: dt.datetime,
                    time_column: str = TRIPS.time_column, width: str | dt.timedelta = "7 days",
                    origin: dt.datetime = DEFAULT_ORIGIN) -> DataFrame:
    """Rows with ``start <= time < end`` read from a chunked copy, chunk column dropped.

    The chunk predicate (chunks starting from the one holding ``start`` and
    before ``end``) prunes partitions; the time predicate is pushed to Parquet.
    """
    first = bucket_start(start, width, origin)
    t = F.col(time_column)
    return (spark.table(name)
            .where((F.col(CHUNK) >= wall_clock(first)) & (F.col(CHUNK) < wall_clock(end)))
            .where((t >= wall_clock(start)) & (t < wall_clock(end)))
            .drop(CHUNK))


def copy_name(base: str, keys: Sequence[str]) -> str:
    return f"{base}_by_{'_'.join(keys)}"


_LEVEL_BITS = 4

ROWS_PER_FILE = 500_000
"""A clustered copy starts a new file after this many rows, so that each file keeps a narrow key range."""


def _interleaved(df: DataFrame, keys: Sequence[str]) -> Column:
    """One number that orders rows by all keys alike: the bits of each key's level, taken in turn.

    A key's level is how many of 15 evenly spaced quantiles lie below its value. Equal
    quantiles each count, so levels are ranks for keys with few values too. They only
    place rows, so approximate ones do.
    """
    steps = 2 ** _LEVEL_BITS
    at = [i / steps for i in range(1, steps)]
    cuts = df.agg(*(F.percentile_approx(k, at, 1000).alias(k) for k in keys)).first()
    code = F.lit(0)
    for i, k in enumerate(keys):
        level = F.lit(0)
        for cut in cuts[k] or []:
            level = level + F.when(F.col(k) > F.lit(cut), 1).otherwise(0)
        for bit in range(_LEVEL_BITS):
            code = code + F.shiftleft(F.shiftright(level, bit).bitwiseAND(F.lit(1)), bit * len(keys) + i)
    return code


def create_clustered(spark: SparkSession, df: DataFrame, name: str, keys: Sequence[str], label_column: str) -> None:
    """Create the table of one clustered copy of ``df``, without rows, unless it exists."""
    cols = ", ".join(f"`{c}` {_sql_type(df, c)}" for c in [*(c for c in df.columns if c != label_column), label_column])
    # Equality lookups (zones, codes) gain from a Bloom filter; range keys
    # (distances, fares) are served by the sorted files' min/max statistics.
    blooms = [f"'parquet.bloom.filter.enabled#{k}' 'true'" for k in keys
              if k != label_column and _sql_type(df, k) in ("int", "bigint", "smallint", "tinyint", "string")]
    options = ", ".join(["partitionOverwriteMode 'dynamic'", f"maxRecordsPerFile '{ROWS_PER_FILE}'", *blooms])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY (`{label_column}`) OPTIONS ({options})")


def add_clustered(df: DataFrame, name: str, keys: Sequence[str], label_column: str, tie_breaker: str | None,
                  files: int | None = None, *, by_label: bool = False) -> None:
    """Append ``df`` to a clustered copy, each label's rows split into files by ``keys`` (see ``arranged``)."""
    rows = arranged(df, keys, label_column, tie_breaker, files, by_label=by_label)
    rows.select(*df.sparkSession.table(name).columns).write.insertInto(name)


def arranged(df: DataFrame, keys: Sequence[str], label_column: str, tie_breaker: str | None,
             files: int | None = None, *, by_label: bool = False) -> DataFrame:
    """``df`` in the order in which a clustered copy stores it.

    With ``by_label``, ``df`` reads a table partitioned by label: each task then holds
    few labels, so it sorts its own rows and writes them in files of narrow key ranges,
    and no row is shuffled. Otherwise, or for a given number of ``files``, rows are
    brought together by range.

    Range bounds cannot split one key value, so the range also runs over ``tie_breaker``
    and the input partition: a zone holding a third of all rows, or a third of all rows
    being copies of one row, still spreads over many tasks while each file keeps a narrow
    key range.  Without ``files`` the number of ranges follows the session's shuffle
    partitions and adaptive execution merges small ones.
    """
    own = [k for k in keys if k != label_column]
    place = df
    if len(own) > 1:
        place, order = place.withColumn("_code", _interleaved(df, own)), ["_code", *own]
    else:
        order = own
    order = [label_column, *order, *([tie_breaker] if tie_breaker and tie_breaker not in own else [])]
    if files or not by_label:
        place = place.withColumn("_input_part", F.spark_partition_id())
        place = place.repartitionByRange(*([files] if files else []), *order, "_input_part")
    return place.sortWithinPartitions(*order)


def cluster_copies(spark: SparkSession, df: DataFrame, base_name: str, key_sets: Sequence[Sequence[str]] = TRIP_KEY_SETS, *,
                   label_column: str = TRIPS.label_column, tie_breaker: str | None = TRIPS.time_column,
                   files_per_copy: int | None = None) -> list[str]:
    """Write one new clustered copy of ``df`` per key set; returns the table names.

    ``base_name`` is a qualified prefix such as ``db.trips``; each copy is the
    table ``<base>_by_<keys>``.
    """
    names = []
    for keys in key_sets:
        names.append(copy_name(base_name, keys))
        create_clustered(spark, df, names[-1], keys, label_column)
        add_clustered(df, names[-1], keys, label_column, tie_breaker, files_per_copy)
    return names
