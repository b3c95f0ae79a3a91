"""Previews: any ``n`` rows, or the first ``n`` in a caller's order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """``n`` rows of ``df``; with ``order_by``, the first ``n`` in that order, ties broken arbitrarily.

    Without an order Spark stops reading once it has ``n`` rows; with one, the
    top ``n`` are kept per task and merged (``TakeOrderedAndProject``), so the
    table is never sorted whole.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
