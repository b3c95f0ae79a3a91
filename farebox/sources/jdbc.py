"""Relational sink and source over JDBC.

The caller supplies the URL, the table and the connection properties (user,
password, driver); nothing is hard-coded.  Spark writes each partition over its
own connection, so ``num_partitions`` bounds the load on the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], *, mode: str = "append",
               num_partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Append (or ``mode``) ``df`` to ``table``; columns bind by name. Raises on failure."""
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.option("batchsize", str(batch_size)).jdbc(url, table, mode=mode, properties=properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read ``table`` back as a DataFrame."""
    return spark.read.jdbc(url, table, properties=properties)
