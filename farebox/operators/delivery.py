"""Whether exported records arrived: each day's exports against the present state of their target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.schema import CRM_KEY, CRM_SYNCED, CRM_VERSION


def export_outcomes(exports: DataFrame, records: DataFrame, key: str = CRM_KEY, version: str = CRM_VERSION, synced: str = CRM_SYNCED) -> DataFrame:
    """One row per export day and key: the rows sent and ``outcome``.

    A key is ``missing`` if no record has it, ``stale`` if the record was accepted
    before the day's latest version was sent, else ``delivered``. Resends are counted
    before the join, so a key sent millions of times is joined once a day.
    """
    sent = exports.groupBy(F.to_date(version).alias("export_day"), key).agg(F.count("*").alias("rows_sent"), F.max(version).alias("_latest"))
    accepted = records.groupBy(key).agg(F.max(synced).alias("_accepted"))
    outcome = F.when(F.col("_accepted").isNull(), "missing").when(F.col("_accepted") < F.col("_latest"), "stale").otherwise("delivered")
    return sent.join(accepted, key, "left").select("export_day", key, "rows_sent", outcome.alias("outcome"))


def undelivered(outcomes: DataFrame) -> DataFrame:
    """The day and key of every record to send again."""
    return outcomes.where("outcome <> 'delivered'").drop("rows_sent")


def delivery_by_day(outcomes: DataFrame) -> DataFrame:
    """Per calendar day from the first export to the last: rows and keys sent, and what became of them.

    Days without exports are listed with zeros, as a skipped upload looks just so.
    """
    counts = [F.count(F.when(F.col("outcome") == x, 1)).alias(f"refs_{x}") for x in ("missing", "stale", "delivered")]
    days = outcomes.groupBy("export_day").agg(F.sum("rows_sent").alias("rows_sent"), F.count("*").alias("refs_sent"), *counts)
    calendar = outcomes.agg(F.min("export_day").alias("a"), F.max("export_day").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("export_day"))
    return calendar.join(days, "export_day", "left").na.fill(0)
