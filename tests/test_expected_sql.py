"""Every job with a stated SQL result returns exactly the statement's rows."""

from __future__ import annotations

import importlib

import pytest

from tests.bags import assert_same_bag
from tests.conftest import duck

MODULES = ["long_trips", "reads", "batches", "quality", "staged", "rollups", "layouts", "loads", "crm"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"farebox.jobs.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_") and name[:-4].lower() in dir(mod):
                fn = getattr(mod, name[:-4].lower())
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=name[:-4].lower()))
    return out


@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_its_sql(spark, sf_dir, duck_sf, job, sql):
    _compare(job(spark, sf_dir), duck_sf, sql)


@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_its_sql_on_odd_rows(spark, odd_dir, job, sql):
    _compare(job(spark, odd_dir), duck(odd_dir), sql)


def _compare(df, con, sql):
    expected = con.execute(sql)
    cols = [d[0] for d in expected.description]
    assert df.columns == cols, (df.columns, cols)
    assert_same_bag(df.collect(), expected.fetchall(), cols)


@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_its_sql_at_the_smallest_scale(spark, small_dir, job, sql):
    _compare(job(spark, small_dir), duck(small_dir), sql)
