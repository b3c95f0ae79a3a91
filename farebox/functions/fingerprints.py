"""Keys made from a row's values alone.

Two rows have the same key exactly when all their values are equal, NULLs being equal
and -0.0 equal to 0.0, whatever file, run or order they come from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_id(rows: DataFrame, columns: Sequence[str]) -> Column:
    """The SHA-256 of the values of ``columns`` in order, as hexadecimal text; never NULL.

    Each value is written with its length before it and NULL as a mark of its own, so
    no value can run into the next. Adding 0 makes -0.0 and 0.0 one value; text and
    times are written as they are.
    """
    parts = []
    for name in columns:
        is_float = rows.schema[name].dataType.typeName() in ("double", "float")
        text = (F.col(name) + 0.0 if is_float else F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """128 bits that tell rows apart, cheaper than a content key: for counting, not for naming."""
    values = [F.col(c) for c in columns]
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*values, *nulls).alias("hash"), F.xxhash64(F.lit("check"), *nulls, *values).alias("check")]
