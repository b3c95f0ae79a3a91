"""Batch sets against the 2021-2023 manifest: loaded, pending, due for replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs.inputs import LABEL_SQL, labelled_trips
from farebox.operators import batches
from farebox.sources.manifest import month_manifest

MANIFEST_YEARS = (2021, 2023)


def loaded_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct labels carried by at least one trip row."""
    return batches.loaded_batches(labelled_trips(spark, sf_dir))


LOADED_BATCHES_SQL = f"SELECT DISTINCT {LABEL_SQL} AS filename FROM taxi_trips WHERE {LABEL_SQL} IS NOT NULL"


def _manifest(spark: SparkSession) -> DataFrame:
    return month_manifest(spark, *MANIFEST_YEARS).select("year", "month", "filename", "file_name")


def pending_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manifest months of 2021-2023 whose label is not loaded yet."""
    return batches.pending_batches(_manifest(spark), loaded_batches(spark, sf_dir)).select(
        "year", "month", "filename", "file_name")


def manifest_sql(start_year: int, end_year: int) -> str:
    """The month manifest of a year range in SQL."""
    return f"""
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       lpad(CAST(y % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST(m AS VARCHAR), 2, '0') AS filename,
       'yellow_tripdata_' || CAST(y AS VARCHAR) || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '.parquet' AS file_name
FROM range({start_year}, {end_year + 1}) AS ys(y), range(1, 13) AS ms(m)
"""


_MANIFEST_SQL = manifest_sql(*MANIFEST_YEARS)

PENDING_BATCHES_SQL = f"""
SELECT * FROM ({_MANIFEST_SQL}) WHERE filename NOT IN ({LOADED_BATCHES_SQL})
"""


def batches_to_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manifest months of 2021-2023 already loaded, which a Replace run reloads."""
    return batches.batches_to_replace(_manifest(spark), loaded_batches(spark, sf_dir)).select(
        "year", "month", "filename", "file_name")


BATCHES_TO_REPLACE_SQL = f"""
SELECT * FROM ({_MANIFEST_SQL}) WHERE filename IN ({LOADED_BATCHES_SQL})
"""
