"""Compare two bags of rows without moving the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.fingerprints import row_hashes


def bag_difference(wanted: DataFrame, held: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Per value of ``by``: rows ``held`` has too few (``missing_rows``) and too many (``surplus_rows``).

    Every wanted row counts +1 and every held row -1 for its fingerprint; what does not
    cancel out is the difference. Repeated rows count each time, and NULLs are equal.
    Counts are added up before the shuffle, so a row repeated millions of times costs one
    entry per task. Values of ``by`` on either side are listed, equal bags with 0 and 0.
    """
    sign = lambda rows, n: rows.select(F.col(by), *row_hashes(columns), F.lit(n).alias("n"))
    left = sign(wanted, 1).union(sign(held, -1)).groupBy(by, "hash", "check").agg(F.sum("n").alias("n"))
    return left.groupBy(by).agg(F.sum(F.greatest("n", F.lit(0))).cast("long").alias("missing_rows"), F.sum(F.greatest(-F.col("n"), F.lit(0))).cast("long").alias("surplus_rows"))
