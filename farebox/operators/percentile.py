"""Exact and approximate percentiles, and the inclusive percentile filter.

``exact_percentile`` returns the linearly interpolated percentile of a column:
sort the ``n`` non-NULL values as v1..vn, take ``h = p(n-1)``, ``k = floor(h)``
and return ``v(k+1) + (h-k)(v(k+2) - v(k+1))`` in double precision.

Spark's built-in ``percentile`` merges a value-to-count map in a single task,
which cannot hold billions of distinct values.  The default ``banded`` method
stays distributed and bounded:

1. one aggregate pass gives ``n`` and an approximate bracket around the target
   rank from ``percentile_approx`` (a mergeable sketch);
2. a histogram pass counts rows below, inside (in ``buckets`` equal-width bins)
   and above the bracket, with each bin's min and max; only ``buckets + 2`` rows
   reach the driver;
3. the bin holding the rank is either resolved directly (its distinct values,
   at most ``detail_limit`` rows, are counted and collected) or becomes the next,
   narrower bracket.

Every step is an exact count, so the answer is exact whatever the sketch's
error; the sketch only keeps the passes few.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_V = "_v"
_N = "_n"
"""Where a row stands for several equal values: how many."""


@dataclass(frozen=True)
class PercentileResult:
    p: float
    value: float | None
    n: int


def _values(df: DataFrame, column: str | Column) -> DataFrame:
    c = F.col(column) if isinstance(column, str) else column
    return df.select(c.cast("double").alias(_V)).where(F.col(_V).isNotNull())


def _check_p(p: float) -> float:
    p = float(p)
    if not 0.0 <= p <= 1.0 or math.isnan(p):
        raise ValueError(f"percentile must lie in [0, 1], got {p}")
    return p


def _size(vals: DataFrame) -> Column:
    return F.sum(_N) if _N in vals.columns else F.count(F.lit(1))


def _histogram(vals: DataFrame, lo: float, hi: float, buckets: int) -> list[tuple[int, int, float, float]]:
    """(bin, count, min, max) over all values; bin -1 is below ``lo``, ``buckets`` above ``hi``."""
    v = F.col(_V)
    if hi > lo:
        # Halving both sides keeps the width finite for values near the double range.
        scaled = F.floor((v / 2 - lo / 2) / (hi / 2 - lo / 2) * buckets)
        inside = F.least(F.greatest(scaled, F.lit(0)), F.lit(buckets - 1))
    else:
        inside = F.lit(0)
    b = F.when(v < lo, -1).when(v > hi, buckets).otherwise(inside).cast("int")
    rows = vals.groupBy(b.alias("b")).agg(_size(vals), F.min(v), F.max(v)).collect()
    return sorted((r[0], r[1], r[2], r[3]) for r in rows)


def _value_counts(vals: DataFrame, lo: float, hi: float) -> list[tuple[float, int]]:
    v = F.col(_V)
    rows = vals.where((v >= lo) & (v <= hi)).groupBy(v).agg(_size(vals)).collect()
    return sorted((r[0], r[1]) for r in rows)


def _rank_values(vals: DataFrame, r: int, need_next: bool, lo: float, hi: float,
                 buckets: int, detail_limit: int) -> tuple[float, float]:
    """The r-th and (r+1)-th smallest values (1-based)."""
    below = 0  # rows known to lie below the current bracket
    outer_next = None  # smallest value above the current bracket, once narrowed
    scope = vals
    for _ in range(64):
        hist = _histogram(scope, lo, hi, buckets)
        cum = below
        target = None
        for i, (b, cnt, bmin, bmax) in enumerate(hist):
            if cum + cnt >= r:
                target = i
                break
            cum += cnt
        if target is None:
            raise RuntimeError("rank beyond the number of values")
        b, cnt, bmin, bmax = hist[target]
        # The (r+1)-th value: inside this bin, or the minimum of the next bin.
        nxt_bin_min = hist[target + 1][2] if target + 1 < len(hist) else outer_next
        if bmin == bmax:
            v_r = bmin
            v_next = v_r if (not need_next or cum + cnt >= r + 1) else nxt_bin_min
            return v_r, v_r if v_next is None else v_next
        if cnt <= detail_limit or (bmin, bmax) == (lo, hi):
            counts = _value_counts(scope, bmin, bmax)
            seen = cum
            v_r = None
            for j, (val, c) in enumerate(counts):
                if v_r is None and seen + c >= r:
                    v_r = val
                    if not need_next or seen + c >= r + 1:
                        return v_r, v_r
                    return v_r, counts[j + 1][0] if j + 1 < len(counts) else nxt_bin_min
                seen += c
            raise RuntimeError("rank not found inside its bin")
        below, lo, hi, outer_next = cum, bmin, bmax, nxt_bin_min
        scope = vals.where((F.col(_V) >= lo) & (F.col(_V) <= hi))
    raise RuntimeError("percentile search did not converge")


def exact_percentile(df: DataFrame, column: str | Column, p: float = 0.9, *, method: str = "banded",
                     accuracy: int = 10_000, buckets: int = 4096, detail_limit: int = 100_000) -> PercentileResult:
    """Exact interpolated percentile of ``column`` over every row of ``df``.

    ``method='builtin'`` uses Spark's ``percentile`` (one pass, but the final
    merge holds every distinct value in one task); ``'banded'`` is the bounded,
    distributed search described in the module docstring.
    """
    p = _check_p(p)
    vals = _values(df, column)
    if method == "builtin":
        row = vals.agg(F.count(F.lit(1)), F.percentile(F.col(_V), F.lit(p))).first()
        return PercentileResult(p, row[1], int(row[0]))
    if method != "banded":
        raise ValueError(f"unknown method {method!r}")
    delta = 4.0 / accuracy
    row = vals.agg(F.count(F.lit(1)),
                   F.percentile_approx(F.col(_V), [max(0.0, p - delta), min(1.0, p + delta)], accuracy)).first()
    n = int(row[0])
    if n == 0:
        return PercentileResult(p, None, 0)
    return _interpolate(vals, p, n, *row[1], buckets, detail_limit)


def _interpolate(vals: DataFrame, p: float, n: int, lo: float, hi: float, buckets: int, detail_limit: int) -> PercentileResult:
    h = p * (n - 1)
    k = math.floor(h)
    frac = h - k
    v1, v2 = _rank_values(vals, k + 1, frac > 0 and k + 1 < n, lo, hi, buckets, detail_limit)
    return PercentileResult(p, v1 + frac * (v2 - v1) if frac > 0 else v1, n)


def percentile_of_counts(counts: DataFrame, value: str, n: str, p: float = 0.9, *, buckets: int = 4096,
                         detail_limit: int = 100_000) -> PercentileResult:
    """Exact percentile where each row of ``counts`` stands for ``n`` equal values; one value may have several rows."""
    p = _check_p(p)
    vals = counts.select(F.col(value).cast("double").alias(_V), F.col(n).alias(_N)).where(F.col(_V).isNotNull())
    v = F.col(_V)
    finite = F.when((v > float("-inf")) & (v < float("inf")), v)
    total, lo, hi = vals.agg(F.sum(_N), F.coalesce(F.min(finite), F.min(v)), F.coalesce(F.max(finite), F.min(v))).first()
    if not total:
        return PercentileResult(p, None, 0)
    return _interpolate(vals, p, int(total), lo, hi, buckets, detail_limit)


def percentile_frame(df: DataFrame, column: str | Column, p: float = 0.9, **kw) -> DataFrame:
    """One row ``(p, percentile, n_values)`` for the exact percentile."""
    res = exact_percentile(df, column, p, **kw)
    return df.sparkSession.createDataFrame([(res.p, res.value, res.n)], "p double, percentile double, n_values bigint")


def _bound(typ: T.DataType, value: float) -> Column:
    """The least value of the column's type that is at or above ``value``, as a literal.

    Comparing a decimal column with a double would cast the column, and a cast
    column is not pushed into the scan.
    """
    if not isinstance(typ, T.DecimalType):
        return F.lit(value)
    step = Decimal(1).scaleb(-typ.scale)
    nearest = Decimal(value).quantize(step)
    return F.lit(nearest if float(nearest) >= value else Decimal(value).quantize(step, ROUND_CEILING)).cast(typ)


def at_or_above(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """Rows whose ``column`` is at or above ``value``; none without a value."""
    return df.where(F.lit(False) if value is None else F.col(column) >= _bound(df.schema[column].dataType, value))


def above_percentile(df: DataFrame, column: str, p: float = 0.9, **kw) -> DataFrame:
    """Whole rows whose ``column`` is at or above the global exact percentile.

    The bound is inclusive, so ties all pass; NULLs never pass; an empty or
    all-NULL column keeps no row.  The threshold becomes a literal, so the
    comparison is pushed into the Parquet scan.
    """
    return at_or_above(df, column, exact_percentile(df, column, p, **kw).value)


def approx_percentile(df: DataFrame, column: str, p: float = 0.9, rank_error: float = 0.001) -> DataFrame:
    """One row ``(p, estimate, n_values)`` from a mergeable quantile sketch.

    The estimate is a value of the column whose rank is within
    ``rank_error * n`` of ``p * n``; ``n_values`` is exact.  The sketch is sized
    at twice the accuracy the error needs, keeping merges inside the bound.
    """
    p = _check_p(p)
    if not 0 < rank_error < 1:
        raise ValueError("rank_error must lie in (0, 1)")
    accuracy = int(math.ceil(2.0 / rank_error))
    c = F.col(column).cast("double")
    return df.agg(F.lit(p).alias("p"),
                  F.percentile_approx(c, F.lit(p), accuracy).alias("estimate"),
                  F.count(c).alias("n_values"))
