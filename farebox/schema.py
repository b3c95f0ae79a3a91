"""Declared table layouts.

A ``TableSpec`` names the columns and types a table must have once loaded, which
column carries the batch label and which carries event time, plus the value rules
a source row must satisfy before it may be loaded.  The taxi trip layout is the
preset used throughout; the same operators work on any spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DECIMAL_TYPE = "decimal(18,4)"
"""Type of every fractional measure once loaded: exact and wide enough for fares."""


@dataclass(frozen=True)
class TableSpec:
    """Columns and load rules of one table.

    ``columns`` lists ``(name, sql_type)`` in declared order; the label column is
    last.  ``required`` columns may not be NULL, ``max_length`` bounds string
    columns, and every integral or decimal column must hold a value that fits its
    declared type exactly.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    label_column: str
    time_column: str
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def data_columns(self) -> list[tuple[str, str]]:
        """The declared columns without the label."""
        return [(c, t) for c, t in self.columns if c != self.label_column]

    def type_of(self, name: str) -> str:
        return dict(self.columns)[name]

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl())


# The declared yellow-taxi trip table, in load order, with the batch label last.
TRIPS = TableSpec(
    name="yellow_taxi_trips",
    columns=(
        ("vendorid", "bigint"),
        ("tpep_pickup_datetime", "timestamp_ntz"),
        ("tpep_dropoff_datetime", "timestamp_ntz"),
        ("passenger_count", DECIMAL_TYPE),
        ("trip_distance", DECIMAL_TYPE),
        ("ratecodeid", DECIMAL_TYPE),
        ("store_and_fwd_flag", "string"),
        ("pulocationid", "int"),
        ("dolocationid", "int"),
        ("payment_type", "int"),
        ("fare_amount", DECIMAL_TYPE),
        ("extra", DECIMAL_TYPE),
        ("mta_tax", DECIMAL_TYPE),
        ("tip_amount", DECIMAL_TYPE),
        ("tolls_amount", DECIMAL_TYPE),
        ("improvement_surcharge", DECIMAL_TYPE),
        ("total_amount", DECIMAL_TYPE),
        ("congestion_surcharge", DECIMAL_TYPE),
        ("airport_fee", DECIMAL_TYPE),
        ("filename", "string"),
    ),
    label_column="filename",
    time_column="tpep_pickup_datetime",
    required=("tpep_pickup_datetime",),
    max_length={"store_and_fwd_flag": 1},
)

TRIP_FILE_DDL = (
    "vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string, "
    "pulocationid int, dolocationid int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double"
)
"""Physical layout of the current monthly files, as published (measures are doubles)."""

TRIP_ROLLUP_MEASURES = (
    ("sum_pax", "sum", "passenger_count"),
    ("high_pax", "max", "passenger_count"),
    ("sum_fare", "sum", "fare_amount"),
    ("max_fare", "max", "fare_amount"),
    ("low_fare", "min", "fare_amount"),
)
"""The five statistics of the pickup rollup: (output name, aggregate, input column)."""

TRIP_ROLLUP_KEY = "pulocationid"
ROLLUP_TABLE = "yellow_taxi_trips_pickup_loc"

# The CRM record layout: the target of the daily export and its delta.
CRM_KEY = "trip_ref"
CRM_VERSION = "exported_at"
CRM_SYNCED = "synced_at"
CRM_DAY = "pickup_day"


def spec_of(df, label_column: str = "filename", time_column: str = "tpep_pickup_datetime",
            name: str = "trips") -> TableSpec:
    """A spec matching an existing DataFrame's columns, label last: for tables kept in a source layout."""
    cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name != label_column]
    cols.append((label_column, df.schema[label_column].dataType.simpleString()))
    return TableSpec(name=name, columns=tuple(cols), label_column=label_column, time_column=time_column)
