"""Deal rows into shards that all have the mixture of the whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window task ranks at a time, about.
BUCKET_ROWS = 20_000
#: A source with fewer rows than this for each shard is a small one.
SMALL = 8


def _rank(rows: DataFrame, within: list[str], place: Column, order: list[str], buckets: int) -> DataFrame:
    """``rank`` of each row, from 0 and gapless, by ``place`` (0 to below 1) and then ``order``.

    Only rows of one bucket of ``place`` are sorted together; what lies before a
    bucket comes from counts.
    """
    rows = rows.withColumn("bucket", F.floor(place * buckets))
    counts = rows.groupBy(*within, "bucket").agg(F.count("*").alias("rows"))
    before = counts.withColumn("before", F.sum("rows").over(Window.partitionBy(*within).orderBy("bucket")) - F.col("rows")).drop("rows")
    own = F.row_number().over(Window.partitionBy(*within, "bucket").orderBy(place, *order)) - 1
    keys = [*within, "bucket"]
    return rows.withColumn("own", own).join(before, keys).withColumn("rank", F.col("before") + F.col("own")).drop("bucket", "before", "own")


def interleave(rows: DataFrame, source: str, key: str, shards: int, seed: int = 0) -> DataFrame:
    """The rows with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Rows are shuffled by a seeded hash of ``key`` and ranked within their source;
    all rows sorted by rank over the source's size are cut into equal shares. So
    shards differ by one row at most, and any stretch of the order has each large
    source in proportion, and small ones together as chance deals them. A null source is a source of its own. Rows that share a key are
    ordered by all their columns' hash; which of two equal rows comes first doesn't
    matter. The columns ``shard`` and ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    work = rows.select(
        F.struct(*rows.columns).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source"),
        F.xxhash64(F.lit(seed), key).alias("shuffled"),
        F.xxhash64(*rows.columns).alias("tie"),
    )
    sizes = work.groupBy("source").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    buckets = total // BUCKET_ROWS + 1
    chance = F.shiftrightunsigned("shuffled", 11) / F.lit(float(1 << 53))
    ranked = _rank(work, ["source"], chance, ["shuffled", "tie"], buckets).join(sizes, "source")
    # Sources of few rows start at places of their own, or those of one size would all meet in the same shards.
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), 11) / F.lit(float(1 << 53))
    offset = F.when(F.col("size") < SMALL * shards, chance).otherwise(0.5)
    ranked = ranked.withColumn("share", (F.col("rank") + offset) / F.col("size")).drop("rank", "size").withColumn("all", F.lit(0))
    placed = _rank(ranked, ["all"], F.col("share"), ["shuffled", "source", "tie"], buckets)
    shard = F.floor(F.col("rank") * shards / F.lit(total))
    first = F.ceil(F.col("shard") * total / F.lit(shards))
    return placed.withColumn("shard", shard.cast("int")).select("row.*", "shard", (F.col("rank") - first).alias("slot"))
