"""Exact and approximate percentiles and the inclusive filter."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.jobs import long_trips
from farebox.operators.percentile import above_percentile, approx_percentile, exact_percentile
from tests.bags import bag


def brute(values, p):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    h = p * (len(v) - 1)
    k = math.floor(h)
    hi = v[k + 1] if k + 1 < len(v) else v[k]
    return v[k] + (h - k) * (hi - v[k])


def frame(spark, values):
    return spark.createDataFrame([(x,) for x in values], "x double")


EDGE_CASES = [
    (list(range(1, 11)), 9.1, 1),
    (list(range(1, 12)), 10.0, 2),
    ([1, 5, 5, 5, 5], 5.0, 4),
    ([1, 2, None], 1.9, 1),
    ([7], 7.0, 1),
]


@pytest.mark.parametrize("method", ["banded", "builtin"])
@pytest.mark.parametrize("values,threshold,kept", EDGE_CASES)
def test_edge_cases(spark, method, values, threshold, kept):
    df = frame(spark, [None if v is None else float(v) for v in values])
    res = exact_percentile(df, "x", 0.9, method=method)
    assert res.value == pytest.approx(threshold)
    assert above_percentile(df, "x", 0.9, method=method).count() == kept


def test_empty_and_all_null(spark):
    for values in ([], [None, None]):
        df = frame(spark, values)
        res = exact_percentile(df, "x", 0.9)
        assert res.value is None and res.n == 0
        assert above_percentile(df, "x", 0.9).count() == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
                min_size=1, max_size=60),
       st.sampled_from([0.0, 0.1, 0.5, 0.9, 0.99, 1.0]))
def test_banded_matches_sorting(spark, values, p):
    df = frame(spark, values)
    # Tiny bins and detail limits force the narrowing passes to run.
    res = exact_percentile(df, "x", p, buckets=3, detail_limit=2, accuracy=20)
    expected = brute(values, p)
    if expected is None:
        assert res.value is None
    else:
        assert res.value == pytest.approx(expected, rel=1e-12, abs=1e-12)


def test_extreme_magnitudes(spark):
    values = [1e-300, -1e300, 1e300, 0.0, 5.0, 5.0, 3.0]
    res = exact_percentile(frame(spark, values), "x", 0.5, buckets=4, detail_limit=1)
    assert res.value == brute(values, 0.5)


def test_distance_percentile_matches_sort(spark, sf_dir):
    rows = long_trips.trips(spark, sf_dir).select("trip_distance").collect()
    expected = brute([r[0] for r in rows], 0.9)
    out = long_trips.distance_percentile(spark, sf_dir).first()
    assert out["percentile"] == expected
    assert out["n_values"] == sum(r[0] is not None for r in rows)


def test_approx_within_rank_error(spark, sf_dir):
    values = sorted(r[0] for r in long_trips.trips(spark, sf_dir).select("trip_distance").collect() if r[0] is not None)
    n, e, p = len(values), 0.001, 0.9
    out = long_trips.approx_distance_percentile(spark, sf_dir).first()
    est = out["estimate"]
    assert est in set(values) and out["n_values"] == n
    lo_rank = 1 + sum(v < est for v in values)
    hi_rank = sum(v <= est for v in values)
    assert lo_rank <= p * n + e * n and hi_rank >= p * n - e * n


def test_approx_empty(spark):
    out = approx_percentile(frame(spark, [None]), "x").first()
    assert out["estimate"] is None and out["n_values"] == 0


def test_first_1000_is_a_sub_bag(spark, sf_dir):
    full = bag(long_trips.long_trips_p90(spark, sf_dir).collect())
    part = bag(long_trips.long_trips_first_1000(spark, sf_dir).collect())
    assert sum(part.values()) == min(1000, sum(full.values()))
    assert not (part - full)


def test_threshold_reaches_the_scan(spark, sf_dir):
    plan = long_trips.long_trips_p90(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(trip_distance" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
