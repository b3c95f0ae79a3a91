"""The typed, label-partitioned trip table as a catalog table over Parquet.

The table is partitioned by batch label alone, so a batch is one partition:
appending adds files under it, replacing a batch is a dynamic partition
overwrite (new files are written before the old partition is swapped out),
deleting a batch drops its partition, and truncating keeps the table and its
schema registered.  Rows are written rebalanced on the label, so one huge batch
is split across tasks, and sorted by pickup time inside each file.  A batch written
alone is dealt out by pickup time, so that all tasks share it.  Every change is noted
in the table's commit records (``farebox.tables.commits``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.schema import TRIPS, TableSpec
from farebox.tables.commits import DYNAMIC_OVERWRITE, batch_commits, committing, drop_batches, keep_records


def create_table(spark: SparkSession, name: str, spec: TableSpec = TRIPS, *, partitioned: bool = True) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the declared columns, partitioned by label."""
    part = f" PARTITIONED BY (`{spec.label_column}`) {DYNAMIC_OVERWRITE}" if partitioned else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl()}) USING parquet{part}")


def _ordered(df: DataFrame, spec: TableSpec, labels: Sequence[str | None]) -> DataFrame:
    """Declared column order, rebalanced on the label and sorted by time in each task.

    The rows of a single label would all go to one task, so those are rebalanced on their time too.
    """
    by = [spec.label_column, spec.time_column] if len(labels) == 1 else [spec.label_column]
    return (df.select(*spec.names).hint("rebalance", *by)
            .sortWithinPartitions(spec.label_column, spec.time_column))


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace exactly the partitions of ``name`` that ``df`` has rows for.

    ``insertInto`` ignores writer options, so the mode comes from the table's
    own storage option (``DYNAMIC_OVERWRITE``), never from a session setting
    that concurrent jobs share.  A table without it is refused, since an
    overwrite would then replace every partition.
    """
    storage = [r[1] for r in df.sparkSession.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
               if r[0] == "Storage Properties"]
    if not storage or "partitionOverwriteMode=dynamic" not in storage[0]:
        raise ValueError(f"{name} was not created with {DYNAMIC_OVERWRITE}")
    df.write.mode("overwrite").insertInto(name)


def _write(df: DataFrame, name: str, spec: TableSpec, overwrite: bool, labels: Sequence[str] | None) -> int:
    label = spec.label_column
    if labels is None:
        labels = [r[0] for r in df.select(label).distinct().collect()]  # reads the label alone
    obs = Observation("written")
    out = _ordered(df, spec, labels).observe(obs, F.count(F.lit(1)).alias("rows"))
    try:
        with committing(df.sparkSession, name, labels, label):
            if overwrite:
                overwrite_partitions(out, name)
            else:
                out.write.insertInto(name)
    except Exception as exc:
        raise RuntimeError(f"write to {name} failed: {exc}") from exc
    return int(obs.get["rows"])


def append_rows(df: DataFrame, name: str, spec: TableSpec = TRIPS, labels: Sequence[str] | None = None) -> int:
    """Append conformed rows under their label partitions; returns rows written.

    ``labels`` names the batches in ``df`` where the caller knows them; otherwise they are looked up.
    """
    return _write(df, name, spec, False, labels)


def replace_batches(df: DataFrame, name: str, spec: TableSpec = TRIPS, labels: Sequence[str] | None = None) -> int:
    """Replace exactly the label partitions present in ``df``; others stay.

    The new files are written first and swapped in at commit, so a failed write
    leaves the old rows in place.  An empty ``df`` replaces nothing; use
    ``delete_batch`` to empty a batch.
    """
    return _write(df, name, spec, True, labels)


def delete_batch(spark: SparkSession, name: str, label: str | None, spec: TableSpec = TRIPS) -> None:
    """Remove every row of one label (None: rows without one); a label without rows changes nothing."""
    column = spec.label_column
    records = keep_records(spark, name, column)
    with committing(spark, name, [label] if label in batch_commits(spark, name, column) else [], column):
        drop_batches(spark, name, [label], column)
    drop_batches(spark, records, [label], column)


def truncate_table(spark: SparkSession, name: str, spec: TableSpec = TRIPS) -> None:
    """Empty the table, keeping it, its schema and its partitioning registered."""
    with committing(spark, name, list(batch_commits(spark, name, spec.label_column)), spec.label_column):
        spark.sql(f"TRUNCATE TABLE {name}")
    spark.sql(f"TRUNCATE TABLE {keep_records(spark, name, spec.label_column)}")


def run_sql(spark: SparkSession, statement: str, args: dict | None = None, database: str | None = None) -> DataFrame:
    """Run one statement in Spark SQL with named parameters (``:name``); errors raise.

    With ``database``, the statement names that database's tables plainly. Names are
    resolved here, so the result keeps its tables whatever database is current later.
    """
    if database is None:
        return spark.sql(statement, args=args or None)
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(statement, args=args or None)
    finally:
        spark.catalog.setCurrentDatabase(before)


def stored_labels(spark: SparkSession, name: str, spec: TableSpec = TRIPS) -> set[str]:
    """Labels whose batch was written whole, from the commit records: no file is listed or read."""
    commits = batch_commits(spark, name, spec.label_column)
    return {label for label, c in commits.items() if c.whole and label is not None}


def current_files(spark: SparkSession, name: str, spec: TableSpec = TRIPS) -> dict[str, list[str]]:
    """Data files of each label partition, from the file listing (no data read)."""
    from urllib.parse import unquote

    out: dict[str, list[str]] = {}
    prefix = f"{spec.label_column}="
    for path in spark.table(name).inputFiles():
        parts = [unquote(p) for p in path.split("/")]
        label = next((p[len(prefix):] for p in parts if p.startswith(prefix)), None)
        if label == "__HIVE_DEFAULT_PARTITION__":
            label = None
        out.setdefault(label, []).append(path.rsplit("/", 1)[-1])
    return {k: sorted(v) for k, v in out.items()}
