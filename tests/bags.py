"""Compare results as bags of rows, with values normalised across engines."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0  # exact; only -0.0 and 0.0 are made equal
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_bag(spark_rows, other_rows, columns=None, limit: int = 5) -> None:
    a, b = bag(spark_rows), bag(other_rows)
    if a != b:
        only_a = list((a - b).items())[:limit]
        only_b = list((b - a).items())[:limit]
        raise AssertionError(f"bags differ ({sum(a.values())} vs {sum(b.values())} rows)\n"
                             f"columns: {columns}\nonly in job: {only_a}\nonly in the statement: {only_b}")
