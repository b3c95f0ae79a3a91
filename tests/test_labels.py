"""Batch labels from file names, and the month manifest."""

from __future__ import annotations

import pytest

from farebox.functions.labels import batch_label, check_label, monthly_file_name
from farebox.sources.manifest import month_manifest

NAMES = [
    ("yellow_tripdata_2022-01.parquet", "22-01"),
    ("yellow_tripdata_2023-12.parquet", "23-12"),
    ("yellow_tripdata_2022-1.parquet", None),
    ("YELLOW_TRIPDATA_2023-03.parquet", None),
    (" yellow_tripdata_2022-06.parquet", None),
    ("yellow_tripdata_2023-05.parquet.tmp", None),
    ("green_tripdata_2022-01.parquet", None),
    ("yellow_tripdata_2023-13.parquet", None),
    ("trip_record_user_guide.pdf", None),
    ("yellow_tripdata_2022-01.parquet\n", None),
    (None, None),
]


def test_labels(spark):
    df = spark.createDataFrame([(n,) for n, _ in NAMES], "name string")
    assert [r[0] for r in df.select(batch_label("name")).collect()] == [lab for _, lab in NAMES]


def test_file_name_in_paths(spark):
    paths = ["s3://bucket/landing/yellow_tripdata_2022-01.parquet",
             "file:/x/source_file=yellow_tripdata_2022-02.parquet/part-0000.snappy.parquet",
             "file:/x/yellow_tripdata_2022-03.parquet/part-0000.snappy.parquet",
             "file:/x/other.parquet"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert [r[0] for r in df.select(monthly_file_name("p")).collect()] == [
        "yellow_tripdata_2022-01.parquet", "yellow_tripdata_2022-02.parquet", "yellow_tripdata_2022-03.parquet", ""]


def test_manifest(spark):
    rows = month_manifest(spark, 2021, 2023, base_url="https://host/trip-data/").collect()
    assert len(rows) == 36
    assert rows[0]["filename"] == "21-01" and rows[0]["file_name"] == "yellow_tripdata_2021-01.parquet"
    assert rows[-1]["url"] == "https://host/trip-data/yellow_tripdata_2023-12.parquet"
    assert len({r["filename"] for r in rows}) == 36
    with pytest.raises(ValueError):
        month_manifest(spark, 2023, 2022)
    with pytest.raises(ValueError):
        check_label("22-01\n")
    with pytest.raises(ValueError):
        month_manifest(spark, 2012, 2013, min_year=2013)
