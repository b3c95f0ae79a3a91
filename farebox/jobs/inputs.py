"""Readers of the input tables, and the conformed trip set both layouts feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import quality
from farebox.sources.trip_files import conform_all, valid_rows


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The unioned monthly trip files as sent, with ``source_file``."""
    return read(spark, sf_dir, "taxi_trips")


def labelled_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trip table: every trip row plus its file's ``YY-MM`` label."""
    return quality.tag_with_label(trips(spark, sf_dir))


def trip_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both physical layouts conformed by name, each row flagged against the declared schema."""
    return conform_all([read(spark, sf_dir, "taxi_trips"), read(spark, sf_dir, "early_trips")])


def conformed_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of every file that fits the declared schema, conformed to it."""
    return valid_rows(trip_candidates(spark, sf_dir))


LABEL_SQL = ("CASE WHEN regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet') "
             "THEN substr(source_file, 19, 2) || '-' || substr(source_file, 22, 2) END")
"""The ``YY-MM`` label of ``source_file`` in SQL, NULL for a non-monthly name."""

_DEC = "DECIMAL(18,4)"


def _fits(c: str) -> str:
    return f"({c} IS NULL OR (NOT isnan({c}::DOUBLE) AND NOT isinf({c}::DOUBLE) AND abs(round({c}::DOUBLE, 4)) < 1e14))"


def _whole(c: str, lo: int, hi: int) -> str:
    return f"({c} IS NULL OR (NOT isnan({c}::DOUBLE) AND {c}::DOUBLE = floor({c}::DOUBLE) AND {c}::DOUBLE BETWEEN {lo} AND {hi}))"


_MEASURES = ["passenger_count", "trip_distance", "ratecodeid", "fare_amount", "extra", "mta_tax", "tip_amount",
             "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"]
_INT = (-(2**31), 2**31 - 1)
_BIG = (-(2**63), 2**63 - 1)


def _layout_sql(table: str, names: dict[str, str]) -> str:
    """One layout conformed in SQL, with its row check; ``names`` maps declared to source names."""
    n = {k: names.get(k, k) for k in
         ["vendorid", "pulocationid", "dolocationid", "payment_type", "ratecodeid", "airport_fee", *_MEASURES]}
    ok = " AND ".join(
        ["tpep_pickup_datetime IS NOT NULL", "(store_and_fwd_flag IS NULL OR length(store_and_fwd_flag) <= 1)",
         _whole(n["vendorid"], *_BIG), _whole(n["pulocationid"], *_INT), _whole(n["dolocationid"], *_INT),
         _whole(n["payment_type"], *_INT), *[_fits(n[m]) for m in _MEASURES]])
    cols = ", ".join([
        f"TRY_CAST({n['vendorid']} AS BIGINT) AS vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime",
        *[f"TRY_CAST({n[m]} AS {_DEC}) AS {m}" for m in ["passenger_count", "trip_distance", "ratecodeid"]],
        "store_and_fwd_flag",
        *[f"TRY_CAST({n[k]} AS INTEGER) AS {k}" for k in ["pulocationid", "dolocationid", "payment_type"]],
        *[f"TRY_CAST({n[m]} AS {_DEC}) AS {m}" for m in _MEASURES[3:]],
        f"{LABEL_SQL} AS filename", "source_file", f"({ok}) AS row_ok"])
    return f"SELECT {cols} FROM {table}"


CANDIDATES_SQL = (
    _layout_sql("taxi_trips", {}) + " UNION ALL " +
    _layout_sql("early_trips", {"vendorid": "VendorID", "ratecodeid": "RatecodeID", "pulocationid": "PULocationID",
                                "dolocationid": "DOLocationID", "airport_fee": "Airport_fee"}))
"""Both layouts conformed by name in SQL, each row with ``row_ok``."""

CONFORMED_SQL = f"""
WITH c AS ({CANDIDATES_SQL}),
good AS (SELECT source_file FROM c GROUP BY source_file HAVING bool_and(row_ok))
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
       store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, filename
FROM c WHERE source_file IN (SELECT source_file FROM good)
"""
"""Rows of every valid file of both layouts, in the declared schema."""
