"""Load monthly trip files as they land, as a checkpointed stream.

The stream watches a landing folder with the ``binaryFile`` source, selecting
only each new file's path (no content is read), so arrival tracking is
Spark's own checkpointed file log.  Each micro-batch hands its few new paths
to a ``foreachBatch`` loader that reads every file with its own physical
schema, conforms it by column name, checks it whole against the declared
schema, and writes the valid files' rows under their label partitions with a
dynamic partition overwrite.  Rejected files are recorded by name in a report
table.  Both writes replace per label or per file, so replaying a batch after
a crash rewrites the same rows: a restart never loads a file twice.  A month may
land as a folder of part files over several batches; each batch loads all parts
that are there, so the last one leaves the whole month, or none of it if a late part is bad.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.labels import SEGMENT_PATTERN
from farebox.schema import TRIPS, TableSpec
from farebox.sources.trip_files import file_report, guarded, read_trip_files, restrict_to
from farebox.tables.catalog import DYNAMIC_OVERWRITE, create_table, delete_batch, overwrite_partitions, replace_batches

log = logging.getLogger(__name__)

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
REPORT_DDL = "filename string, row_count bigint, bad_rows bigint, status string, path string, source_file string"


def ensure_report(spark: SparkSession, table: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({REPORT_DDL}) USING parquet PARTITIONED BY (source_file) {DYNAMIC_OVERWRITE}")


def _file_name(path: str) -> str:
    import re

    m = re.search(SEGMENT_PATTERN.replace(r"\z", r"\Z"), path)  # Python spells the absolute end \Z
    return m.group(1) if m else path.rsplit("/", 1)[-1]


def whole_months(spark: SparkSession, paths: list[str]) -> list[str]:
    """The given files, and every other part that has landed in their months' folders."""
    folders = set()
    for path in paths:
        name = _file_name(path)
        root = path[:path.rfind(name) + len(name)]
        if root != path:
            folders.add(root)
    if not folders:
        return paths
    parts = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
             .load(sorted(folders)).select("path"))
    return sorted(set(paths) | {r["path"] for r in parts.collect()})  # the parts of this batch's months


def load_landed_files(spark: SparkSession, paths: list[str], table: str, report_table: str,
                      spec: TableSpec = TRIPS) -> DataFrame:
    """Check and load the given landed files; returns their report rows."""
    paths = whole_months(spark, paths)
    candidates = read_trip_files(spark, paths, spec)
    outcomes = file_report(candidates, spec).collect()  # one row per landed file of this batch
    good = sorted(r["source_file"] for r in outcomes if r["status"] == "valid")
    for r in outcomes:
        if r["status"] != "valid":
            log.warning("landed file %s rejected: %d rows break the declared schema", r["source_file"], r["bad_rows"])
            if r[spec.label_column] is not None:
                delete_batch(spark, table, r[spec.label_column], spec)  # parts that landed before and were valid
    if good:
        labels = list({r[spec.label_column] for r in outcomes if r["status"] == "valid"})
        replace_batches(guarded(restrict_to(candidates, "source_file", good)).select(*spec.names), table, spec, labels)
    by_name = {_file_name(p): p for p in paths}
    rows = [(r[spec.label_column], int(r["row_count"]), int(r["bad_rows"]),
             "loaded" if r["status"] == "valid" else "rejected", by_name.get(r["source_file"]), r["source_file"])
            for r in outcomes]
    out = spark.createDataFrame(rows, REPORT_DDL)
    overwrite_partitions(out, report_table)
    return out


def start_file_loader(spark: SparkSession, landing_dir: str, table: str, report_table: str, checkpoint: str, *,
                      files_per_trigger: int = 4, available_now: bool = True,
                      spec: TableSpec = TRIPS) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the landing-folder loader."""
    create_table(spark, table, spec)
    ensure_report(spark, report_table)
    arrivals = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.parquet")
                .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_trigger)
                .load(landing_dir).select("path"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r[0] for r in batch.collect())  # at most files_per_trigger paths
        if paths:
            load_landed_files(spark, paths, table, report_table, spec)

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
