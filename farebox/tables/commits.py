"""Commit records: which version of each batch a table holds, and whether it is whole.

A write marks its batches as open, writes them, and then records one new commit ID for
each. A write that stops part way leaves its batches open: a load fetches them again,
and whatever is derived from the table reads them again. One small row per batch
answers all this, so planning neither lists files nor reads rows.

What is derived from a table keeps a ledger of the commits it was made from, in the
same form; ``changes_since`` compares the two.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farebox.functions.labels import check_label

DYNAMIC_OVERWRITE = "OPTIONS (partitionOverwriteMode 'dynamic')"
"""Storage option of every partitioned table farebox creates: an overwrite replaces
only the partitions the new rows fall in, whatever the session's setting."""


@dataclass(frozen=True)
class Commit:
    commit_id: str
    whole: bool


@dataclass(frozen=True)
class Changes:
    """Batches to derive again, batches that are gone, and the commits now in the table."""

    changed: list[str | None]
    removed: list[str | None]
    commits: dict[str | None, Commit]


def _create(spark: SparkSession, name: str, label: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (commit_id string, whole boolean, `{label}` string) "
              f"USING parquet PARTITIONED BY (`{label}`) {DYNAMIC_OVERWRITE}")


def _put(spark: SparkSession, name: str, label: str, commits: dict[str | None, Commit]) -> None:
    """Write one record per batch, replacing those batches' earlier records only."""
    if commits:
        rows = [F.struct(F.lit(c.commit_id).alias("commit_id"), F.lit(c.whole).alias("whole"),
                         F.lit(x).cast("string").alias(label)) for x, c in commits.items()]
        spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows))).write.mode("overwrite").insertInto(name)


def _read(spark: SparkSession, name: str, label: str) -> dict[str | None, Commit]:
    return {r[label]: Commit(r["commit_id"], r["whole"]) for r in spark.table(name).collect()}  # one row per batch


def drop_batches(spark: SparkSession, table: str, labels: Sequence[str | None], label: str) -> None:
    """Drop the partitions of these labels (None: rows without one) in one statement."""
    if labels:
        specs = ", ".join(f"PARTITION (`{label}` = " + ("NULL" if x is None else f"'{check_label(x)}'") + ")" for x in labels)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def keep_records(spark: SparkSession, table: str, label: str) -> str:
    """The name of the table's records. Where it has none yet, the batches it holds count as whole."""
    name = f"{table}_commits"
    if not spark.catalog.tableExists(name):
        held = [r[0] for r in spark.table(table).select(label).distinct().collect()]
        _create(spark, name, label)
        _put(spark, name, label, {x: Commit(uuid.uuid4().hex, True) for x in held})
    return name


def batch_commits(spark: SparkSession, table: str, label: str) -> dict[str | None, Commit]:
    """The present commit of every batch."""
    return _read(spark, keep_records(spark, table, label), label)


@contextmanager
def committing(spark: SparkSession, table: str, labels: Sequence[str | None], label: str) -> Iterator[None]:
    """Keep the batches open while the block writes them; if it fails, they stay open."""
    name, commit_id = keep_records(spark, table, label), uuid.uuid4().hex
    _put(spark, name, label, {x: Commit(commit_id, False) for x in labels})
    yield
    _put(spark, name, label, {x: Commit(commit_id, True) for x in labels})


def changes_since(spark: SparkSession, table: str, ledger: str, label: str) -> Changes:
    """What happened to ``table`` since the commits in ``ledger``, which is created if absent.

    Changed batches are taken off the ledger at once. ``settle`` puts them back when the
    derived data is written, so a stop in between is noticed next time.
    """
    _create(spark, ledger, label)
    now, seen = batch_commits(spark, table, label), _read(spark, ledger, label)
    order = lambda x: (x is None, x or "")
    changed = sorted((x for x, c in now.items() if not c.whole or seen.get(x) != c), key=order)
    drop_batches(spark, ledger, [x for x in changed if x in seen], label)
    return Changes(changed, sorted((x for x in seen if x not in now), key=order), now)


def settle(spark: SparkSession, ledger: str, changes: Changes, label: str) -> None:
    """Note that the derived data holds these changes; open batches are left to be done again."""
    _put(spark, ledger, label, {x: changes.commits[x] for x in changes.changed if changes.commits[x].whole})
    drop_batches(spark, ledger, changes.removed, label)
