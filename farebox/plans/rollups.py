"""The stored pickup rollup: created once, then kept current by refresh.

``materialize_rollup`` stores the rollup under a name, filled at creation, and
does nothing if that table exists.

``refresh_rollup`` keeps it current after appends, replaces and deletes without
rescanning unchanged batches.  It stores a partial rollup per batch label
(``<rollup>_parts``) and a ledger of the commit each partial was built from
(``<rollup>_sources``).  A refresh compares the ledger with the trip table's
commit records: labels with another commit (appended, replaced, or left
stale by a crash between the fact write and an earlier refresh) are re-aggregated
with partition pruning, partials of removed labels are dropped, and the partials
are merged (sum of sums, max of maxima, min of minima) into the stored rollup.
A changed label's ledger entry is removed first and written back only after the
merged rollup is stored, so a stop at any step is seen as stale next time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farebox.operators.rollup import bucket_rollup, merge_partials, trip_rollup
from farebox.schema import TRIPS
from farebox.tables.commits import DYNAMIC_OVERWRITE, changes_since, drop_batches, settle

LABEL = TRIPS.label_column
ROLLUP_COLUMNS = ["pulocationid", "bucket", "sum_pax", "high_pax", "sum_fare", "max_fare", "low_fare"]
_ROLLUP_DDL = ("pulocationid int, bucket timestamp_ntz, sum_pax decimal(28,4), high_pax decimal(18,4), "
               "sum_fare decimal(28,4), max_fare decimal(18,4), low_fare decimal(18,4)")


def materialize_rollup(spark: SparkSession, fact_table: str, rollup_table: str) -> bool:
    """Create and fill ``rollup_table`` unless it exists; True when it was created."""
    if spark.catalog.tableExists(rollup_table):
        return False
    trip_rollup(spark.table(fact_table)).write.mode("ignore").format("parquet").saveAsTable(rollup_table)
    return True


def _ensure(spark: SparkSession, rollup_table: str) -> str:
    parts = f"{rollup_table}_parts"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {parts} ({_ROLLUP_DDL}, {LABEL} string) USING parquet PARTITIONED BY ({LABEL}) {DYNAMIC_OVERWRITE}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {rollup_table} ({_ROLLUP_DDL}) USING parquet")
    return parts


def changed_rows(spark: SparkSession, fact_table: str, labels: list[str | None]):
    """The fact rows of the given labels only: a partition filter, so other batches are not read."""
    return spark.table(fact_table).where(_in_labels(labels))


def _in_labels(labels: list[str | None]):
    named = [label for label in labels if label is not None]
    cond = F.col(LABEL).isin(named) if named else F.lit(False)
    return cond | F.col(LABEL).isNull() if None in labels else cond


def refresh_rollup(spark: SparkSession, fact_table: str, rollup_table: str) -> dict[str, list[str]]:
    """Bring ``rollup_table`` up to date with ``fact_table``; returns what changed."""
    parts, ledger = _ensure(spark, rollup_table), f"{rollup_table}_sources"
    changes = changes_since(spark, fact_table, ledger, LABEL)
    if changes.changed or changes.removed:
        drop_batches(spark, parts, changes.changed + changes.removed, LABEL)
        if changes.changed:
            fact = changed_rows(spark, fact_table, changes.changed)
            bucket_rollup(fact, extra_keys=[LABEL]).select(*ROLLUP_COLUMNS, LABEL).write.insertInto(parts)
        merged = merge_partials(spark.table(parts))
        merged.select(*ROLLUP_COLUMNS).write.mode("overwrite").insertInto(rollup_table)
        settle(spark, ledger, changes, LABEL)
    return {"changed": changes.changed, "removed": changes.removed}
