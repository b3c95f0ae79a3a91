"""Monthly trip files: conform each physical layout to the declared table.

Monthly files drift: column names change case (``VendorID``, ``Airport_fee``),
integers arrive as doubles and decimals as integers.  ``conform`` maps columns by
name, case ignored, checks every source value against its declared type and casts
it.  Each row keeps its ``source_file`` and a ``_row_ok`` flag, so layouts can be
unioned and checked per file afterwards.

A file loads whole or not at all: ``file_report`` aggregates the row flags per
file (a partial aggregate, so one huge file costs no more than many small ones),
and ``valid_rows`` keeps the rows of the files that passed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.checks import value_ok
from farebox.functions.labels import batch_label, monthly_file_name
from farebox.schema import TRIPS, TableSpec

ROW_OK = "_row_ok"
SOURCE_FILE = "source_file"


def _lookup(df: DataFrame) -> dict[str, str]:
    by_lower: dict[str, str] = {}
    for c in df.columns:
        key = c.lower()
        if key in by_lower:
            raise ValueError(f"columns {by_lower[key]!r} and {c!r} differ only in case")
        by_lower[key] = c
    return by_lower


def conform(raw: DataFrame, spec: TableSpec = TRIPS, *, source_file: str = SOURCE_FILE,
            label: Column | None = None) -> DataFrame:
    """Cast one layout to ``spec`` by column name, flagging rows that break it.

    Output: the declared data columns in order, the label column (by default cut
    from ``source_file``), ``source_file`` and ``_row_ok``.  A declared column the
    layout lacks is NULL; if it is required, every row breaks the schema.  A layout that carries its own label column must agree
    with the file's label, row by row.  Casts are ``try_cast`` so a broken row never fails the
    job; such rows carry ``_row_ok = false`` and their file is rejected whole.
    """
    by_lower = _lookup(raw)
    types = {f.name: f.dataType for f in raw.schema.fields}
    values: list[Column] = []
    checks: list[Column] = []
    for name, typ in spec.data_columns:
        src = by_lower.get(name.lower())
        if src is None:
            if name in spec.required:
                checks.append(F.lit(False))  # no row of such a file can be loaded: it is rejected by name
            values.append(F.lit(None).cast(typ).alias(name))
            continue
        c = F.col(f"`{src}`")
        checks.append(value_ok(c, types[src], typ, required=name in spec.required,
                               max_length=spec.max_length.get(name)))
        cast = c if raw.schema[src].dataType.simpleString() == typ else c.try_cast(typ)
        values.append(cast.alias(name))
    lab = label if label is not None else batch_label(F.col(source_file))
    own = by_lower.get(spec.label_column.lower())
    if own is not None:
        # A file that carries its own label must agree with the label of its name.
        checks.append(F.col(f"`{own}`").isNull() | (F.col(f"`{own}`").cast("string") == lab))
    ok = F.lit(True)
    for chk in checks:
        ok = ok & chk
    return raw.select(*values, lab.alias(spec.label_column), F.col(source_file).alias(SOURCE_FILE),
                      F.coalesce(ok, F.lit(False)).alias(ROW_OK))


def conform_all(layouts: Iterable[DataFrame], spec: TableSpec = TRIPS, *, label: Column | None = None) -> DataFrame:
    """Conform several layouts and union them by name."""
    out: DataFrame | None = None
    for raw in layouts:
        c = conform(raw, spec, label=label)
        out = c if out is None else out.unionByName(c)
    if out is None:
        raise ValueError("no layouts given")
    return out


def file_report(candidates: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """One row per source file: label, row count, bad rows and status.

    ``status`` is ``valid`` when no row breaks the declared schema, else
    ``rejected``.  Repeated rows count each time.  Only counts are aggregated
    (a hash aggregate with fixed-width buffers); the label is cut from the file
    name afterwards.
    """
    return (candidates.groupBy(SOURCE_FILE)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(~F.col(ROW_OK), True)).alias("bad_rows"))
            .select(SOURCE_FILE, batch_label(F.col(SOURCE_FILE)).alias(spec.label_column), "row_count", "bad_rows",
                    F.when(F.col("bad_rows") == 0, "valid").otherwise("rejected").alias("status")))


def restrict_to(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose ``column`` is one of ``values``, such as the names or labels of monthly files.

    The list becomes a literal ``IN`` that reaches the Parquet scan, and prunes
    partitions when the column is one.
    """
    return df.where(F.col(column).isin(list(values)) if values else F.lit(False))


def valid_files(report: DataFrame) -> tuple[list[str], list[str]]:
    """Collect the valid and rejected file names of a report (one row per file)."""
    rows = report.select(SOURCE_FILE, "status").collect()
    valid = sorted(r[0] for r in rows if r[1] == "valid")
    rejected = sorted(r[0] for r in rows if r[1] != "valid")
    return valid, rejected


def guarded(rows: DataFrame) -> DataFrame:
    """Fail the job, naming the file, if a row of a file found valid breaks the schema.

    Files are checked in one pass and read again to be written; should a file
    change in between, the write fails instead of loading part of it.
    """
    message = F.concat(F.lit("a row of "), F.col(SOURCE_FILE), F.lit(" breaks the declared schema"))
    return rows.where(F.assert_true(F.col(ROW_OK), message).isNull())


def valid_rows(candidates: DataFrame, report: DataFrame | None = None, spec: TableSpec = TRIPS) -> DataFrame:
    """The declared columns of every row of every valid file, repeats kept.

    For reading: later passes prune to the columns they use.  Writers add
    ``guarded``, which needs every column's check.
    """
    rep = report if report is not None else file_report(candidates, spec)
    good, _ = valid_files(rep)
    return restrict_to(candidates, SOURCE_FILE, good).select(*spec.names)


def _footer_reader():
    """Per-partition reader of Parquet footers; self-contained for executors."""

    def uri(path: str) -> str:
        import re

        if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:/[^/]", path):  # Hadoop's scheme:/path
            scheme, rest = path.split(":", 1)
            return f"{scheme}://{rest}"
        return path if "://" in path else "file://" + path

    def run(batches):
        import pandas as pd
        import pyarrow.parquet as pq
        from pyarrow import fs

        for pdf in batches:
            layouts = []
            for path in pdf["path"]:
                filesystem, where = fs.FileSystem.from_uri(uri(path))
                info = filesystem.get_file_info(where)
                if info.type == fs.FileType.Directory:  # a folder written by Spark: its first data file
                    found = filesystem.get_file_info(fs.FileSelector(where, recursive=True))
                    where = sorted(f.path for f in found if f.path.endswith(".parquet")
                                   and not f.base_name.startswith(("_", ".")))[0]
                with filesystem.open_input_file(where) as handle:
                    schema = pq.read_schema(handle)
                layouts.append(", ".join(f"{f.name}: {f.type}" for f in schema))
            yield pd.DataFrame({"path": pdf["path"], "layout": layouts})
    return run


def group_by_layout(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Group Parquet files (or Spark-written folders) by physical schema.

    The footers are read on executors in one job, a task per batch of paths,
    so thousands of files cost one pass; only a path and a schema string per
    file come back.
    """
    if not paths:
        return []
    parts = max(1, min(len(paths), spark.sparkContext.defaultParallelism))
    listing = spark.createDataFrame([(p,) for p in paths], "path string").repartition(parts)
    groups: dict[str, list[str]] = {}
    for r in listing.mapInPandas(_footer_reader(), "path string, layout string").collect():
        groups.setdefault(r["layout"], []).append(r["path"])
    return [sorted(g) for _, g in sorted(groups.items())]


def read_trip_files(spark: SparkSession, paths: list[str], spec: TableSpec = TRIPS) -> DataFrame:
    """Read monthly files with drifting layouts into one conformed candidate set.

    Files are grouped by physical schema (``group_by_layout``); each group is
    one Parquet scan, conformed separately, and the groups are unioned by name.
    ``source_file`` is the monthly file name found in each row's path.
    """
    return conform_all([_named(spark.read.parquet(*group)) for group in group_by_layout(spark, paths)], spec, label=F.col(_LABEL))


_PATH, _LABEL = "_file_path", "_file_label"


def _named(raw: DataFrame) -> DataFrame:
    """The rows with the name and label of their file.

    Both take regular expressions on the path, so they are worked out once per stored file
    and joined to its rows; finding the paths reads no column.
    """
    paths = raw.select(F.col("_metadata.file_path").alias(_PATH), F.col("_metadata.file_name").alias("_own")).distinct()
    name = monthly_file_name(_PATH)
    name = F.when(name != "", name).otherwise(F.col("_own"))
    found = [tuple(r) for r in paths.select(_PATH, name, batch_label(name)).collect()]  # one row per stored file
    files = raw.sparkSession.createDataFrame(found, f"{_PATH} string, {SOURCE_FILE} string, {_LABEL} string")
    return raw.withColumn(_PATH, F.col("_metadata.file_path")).drop(SOURCE_FILE).join(F.broadcast(files), _PATH).drop(_PATH)
