"""Load laws on random starting states: Replace equals a fresh load; Skip twice equals Skip once."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.jobs.inputs import read, trip_candidates
from farebox.plans.ingest import load_months
from farebox.schema import TRIPS
from farebox.session import new_run
from farebox.sources.trip_files import SOURCE_FILE
from farebox.tables import catalog
from tests.bags import bag

MONTHS = [f"yellow_tripdata_2023-{m:02d}.parquet" for m in range(1, 13)]


@settings(max_examples=3, deadline=None)
@given(st.sets(st.sampled_from(MONTHS), max_size=6), st.sampled_from(MONTHS), st.integers(0, 20))
def test_replace_after_any_start_equals_a_fresh_load(spark, small_dir, preloaded, trimmed, min_fare):
    run = new_run(spark, "load_laws")
    cand, listing = trip_candidates(spark, small_dir), read(spark, small_dir, "source_listing")
    # A made-up republication: one month comes back with only its fares at or above a bound.
    republished = cand.where((F.col(SOURCE_FILE) != trimmed) | (F.col("fare_amount") >= min_fare))
    t, fresh = run.table("t"), run.table("fresh")
    for name in (t, fresh):
        catalog.create_table(spark, name)
    load_months(spark, t, cand.where(F.col(SOURCE_FILE).isin(sorted(preloaded) or ["none"])), listing, 2023, 2023, "skip")
    load_months(spark, t, republished, listing, 2023, 2023, "replace")
    load_months(spark, fresh, republished, listing, 2023, 2023, "skip")
    once = bag(spark.table(t).collect())
    assert once == bag(spark.table(fresh).collect())
    load_months(spark, t, republished, listing, 2023, 2023, "skip")
    assert bag(spark.table(t).collect()) == once
    assert spark.table(t).columns == TRIPS.names
