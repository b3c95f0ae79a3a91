"""Connected components of a graph held as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import checkpointed


def _toward_least(links: DataFrame, low: str, high: str) -> DataFrame:
    """Each node's neighbours on one side of it, linked to the least node around it."""
    least = links.groupBy(F.col(low).alias("node")).agg(F.least(F.min(high), F.first(low)).alias("least"))
    return links.withColumnRenamed(low, "node").join(least, "node").select(F.col(high).alias("other"), "least", "node")


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: rows of ``node`` and ``component``, its least node.

    ``links`` has two columns of ids, in any order; loops and repeats are harmless.
    Alternates between linking every node's larger and smaller neighbours to the
    least node around it until nothing changes, so only links move, never a whole
    component. Each step is written to the checkpoint folder.
    """
    a, b = links.columns
    links = checkpointed(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct())
    before = None
    while True:
        both = links.select(F.col("high").alias("a"), F.col("low").alias("b")).union(links.select("low", "high"))
        large = _toward_least(both, "a", "b").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).where("high > low").distinct()
        small = _toward_least(large, "high", "low")
        links = checkpointed(small.select(F.col("other").alias("high"), F.col("least").alias("low")).union(small.select("node", "least")).where("high > low").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
