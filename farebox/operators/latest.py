"""Latest version per key, and upsert by key.

Both are one hash aggregate on the key: ``max`` over a struct whose first field
is the version orders rows by version and, on ties, by the remaining fields, so
the winner is deterministic and independent of input order.  The partial
aggregate keeps one candidate per key per task, so a key resent millions of
times never gathers its rows in one place, and no sort or window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(delta: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns unchanged."""
    rest = [c for c in delta.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias("_w")
    return delta.groupBy(key).agg(best).select(key, *[F.col(f"_w.{c}").alias(c) for c in [version, *rest]]).select(*delta.columns)


def merge_by_key(target: DataFrame, delta: DataFrame, key: str, version: str, synced: str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The target after applying ``delta``: one row per key of either side.

    A key in the delta takes its latest delta row, with ``synced`` set to that
    row's ``version``, whatever the target held; other keys keep their target
    row.  Target and delta are unioned and reduced in one aggregate, with a
    priority field ranking delta rows above target rows.
    """
    cols = list(columns or target.columns)
    payload = [c for c in cols if c not in (key, synced)]
    old = target.select(F.lit(0).alias("_prio"), F.col(synced).alias("_ver"), key, *payload)
    new = delta.select(F.lit(1).alias("_prio"), F.col(version).alias("_ver"), key, *payload)
    both = old.unionByName(new)
    best = F.max(F.struct("_prio", "_ver", *payload)).alias("_w")
    out = both.groupBy(key).agg(best)
    fields = {c: F.col(f"_w.{c}") for c in payload}
    fields[synced] = F.col("_w._ver")
    return out.select(*[(F.col(key) if c == key else fields[c]).alias(c) for c in cols])
