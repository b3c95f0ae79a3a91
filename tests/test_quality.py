"""Batch quality reports against brute-force counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from farebox.operators.quality import batch_quality_summary, mislabelled_rows

SCHEMA = "a bigint, b bigint, tpep_pickup_datetime timestamp_ntz, filename string"
J = dt.datetime(2023, 1, 5)
D = dt.datetime(2022, 12, 31, 23, 59, 59, 999999)
# Made-up rows: NULLs in swapped places hash alike, so they exercise the exact check.
ROWS = [(1, None, J, "23-01"), (None, 1, J, "23-01"), (1, None, J, "23-01"), (2, 2, None, "23-01"),
        (2, 2, None, "23-01"), (2, 2, None, "23-01"), (3, 3, D, "23-01"), (3, 3, D, "23-02"),
        (4, 4, J, None), (4, 4, J, None)] + [(9, 9, J, "23-02")] * 50


def brute(rows):
    out = defaultdict(lambda: dict(row_count=0, outside=0, nulls=0, times=[]))
    for r in rows:
        o = out[r[3]]
        o["row_count"] += 1
        if r[2] is None:
            o["nulls"] += 1
        else:
            o["times"].append(r[2])
            if r[3] is not None and (r[2].year, r[2].month) != (2000 + int(r[3][:2]), int(r[3][3:])):
                o["outside"] += 1
    for label, o in out.items():
        copies = Counter(r for r in rows if r[3] == label)
        o["repeated"] = o["row_count"] - len(copies)
    return out


def test_summary_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    got = {r["filename"]: r for r in batch_quality_summary(df).collect()}
    exp = brute(ROWS)
    assert set(got) == set(exp)
    for label, e in exp.items():
        g = got[label]
        assert (g["row_count"], g["outside_month_rows"], g["null_pickup_rows"], g["repeated_rows"]) == \
            (e["row_count"], e["outside"], e["nulls"], e["repeated"]), label
        assert g["min_pickup"] == (min(e["times"]) if e["times"] else None)
        assert g["max_pickup"] == (max(e["times"]) if e["times"] else None)


def test_mislabelled_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = Counter((r["a"], r["filename"], r["pickup_month"]) for r in mislabelled_rows(df).collect())
    expected = Counter((r[0], r[3], r[2].date().replace(day=1)) for r in ROWS
                       if r[2] is not None and r[3] is not None
                       and (r[2].year, r[2].month) != (2000 + int(r[3][:2]), int(r[3][3:])))
    assert got == expected and sum(got.values()) == 52
