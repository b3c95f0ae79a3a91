"""Sessions and the shared work area.

Jobs that write tables keep them under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a cluster), each run in its own
catalog database there.  Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "farebox", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: ANSI SQL, adaptive execution, no UI."""
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.ansi.enabled", "true"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    When unset, a local session gets a new temporary folder, set as its
    checkpoint folder too; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)  # so checkpoint() writes to the same shared folder
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    root = tempfile.mkdtemp(prefix="farebox-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared work folder, cutting its lineage.

    The data is written once to reliable storage, so a lost executor never
    forces the plan behind it to run again.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class Run:
    """One job run: a folder of its own and a catalog database located inside it."""

    path: str
    database: str

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"


def new_run(spark: SparkSession, job: str) -> Run:
    """Create a fresh run folder and database for ``job``."""
    tag = uuid.uuid4().hex[:10]
    path = f"{work_root(spark)}/farebox/{job}-{tag}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    database = f"fb_{job}_{tag}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{path}/db'")
    return Run(path, database)
