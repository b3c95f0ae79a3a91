"""Batch sets: which labels are loaded, pending, or due for replacement.

The set of loaded labels is small by construction (a ``YY-MM`` label has at most
1,200 values), so after the distinct it is broadcast for the manifest joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.schema import TRIPS


def loaded_batches(table: DataFrame, label_column: str = TRIPS.label_column) -> DataFrame:
    """Distinct labels that at least one row carries (not the catalog's partitions)."""
    return table.select(label_column).where(F.col(label_column).isNotNull()).distinct()


def pending_batches(manifest: DataFrame, loaded: DataFrame, label_column: str = TRIPS.label_column) -> DataFrame:
    """Manifest months whose label is not loaded yet."""
    return manifest.join(F.broadcast(loaded), label_column, "left_anti")


def batches_to_replace(manifest: DataFrame, loaded: DataFrame, label_column: str = TRIPS.label_column) -> DataFrame:
    """Manifest months whose label is already loaded; a Replace run reloads them."""
    return manifest.join(F.broadcast(loaded), label_column, "left_semi")


def loaded_label_set(table: DataFrame, label_column: str = TRIPS.label_column) -> set[str]:
    """The loaded labels as a Python set, read once per run."""
    return {r[0] for r in loaded_batches(table, label_column).collect()}


def batch_row_counts(table: DataFrame, label_column: str = TRIPS.label_column) -> dict[str, int]:
    """Rows per label, reading only the label column."""
    return {r[0]: int(r[1]) for r in table.groupBy(label_column).count().collect()}
