"""Shared fixtures: one local session and the test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import os
import tempfile

import pytest


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="farebox-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", checkpoints)
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return scale_dir("odd")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return scale_dir("sf0.001")


TABLES = ["taxi_trips", "early_trips", "source_listing", "staged_csv_lines", "crm_trips", "trip_exports", "events"]


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_sf(sf_dir):
    return duck(sf_dir)
