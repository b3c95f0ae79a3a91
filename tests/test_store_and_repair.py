"""Loads from a file store, repair, CRM pushes and syncs: small cases and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from farebox.functions.fingerprints import content_id
from farebox.jobs.crm import PUSHED_RECORDS_SQL, crm_push_trips
from farebox.jobs.inputs import read, trip_candidates, trips
from farebox.operators.delivery import delivery_by_day, export_outcomes, undelivered
from farebox.plans import crm_push
from farebox.plans.exports import read_target
from farebox.plans.repair import repair_table
from farebox.plans.store_load import load_from_store
from farebox.schema import ROLLUP_TABLE, TRIPS
from farebox.session import new_run
from farebox.tables import catalog
from tests.bags import assert_same_bag
from tests.conftest import duck


def _publish(rows, folder: str, month: str) -> str:
    path = f"{folder}/yellow_tripdata_{month}.parquet"
    rows.where(F.col("source_file") == f"yellow_tripdata_{month}.parquet").drop("source_file").write.mode("overwrite").parquet(path)
    return path


def _statuses(result) -> dict:
    return {r.filename: (r.status, r[-1]) for r in result.report.collect() if r.status != "missing"}


def test_a_broken_transfer_loads_nothing_and_is_fetched_next_time(spark, small_dir):
    run = new_run(spark, "store_test")
    rows = trips(spark, small_dir)
    table = run.table(TRIPS.name)
    urls = {m: _publish(rows, run.folder("store"), m) for m in ("2022-01", "2022-02")}

    def load(urls, method="skip"):
        listing = spark.createDataFrame([(f"yellow_tripdata_{m}.parquet", 10, url) for m, url in urls.items()], "file_name string, size_bytes bigint, url string")
        return _statuses(load_from_store(spark, run.database, listing, run.folder("staged"), 2022, 2022, method, cluster=False))

    counts = {m: rows.where(F.col("source_file") == f"yellow_tripdata_{m}.parquet").count() for m in urls}
    first = load(urls | {"2022-02": urls["2022-02"] + ".gone"})
    assert first == {"22-01": ("loaded", counts["2022-01"]), "22-02": ("failed", 0)}
    files = catalog.current_files(spark, table)["22-01"]
    assert load(urls) == {"22-01": ("skipped", 0), "22-02": ("loaded", counts["2022-02"])}
    assert catalog.current_files(spark, table)["22-01"] == files
    # A republished month has other files than the one fetched before.
    kept = rows.where("fare_amount >= 0")
    _publish(kept, run.folder("store"), "2022-01")
    left = kept.where(F.col("source_file") == "yellow_tripdata_2022-01.parquet").count()
    assert load(urls, "replace")["22-01"] == ("replaced", left)
    assert spark.table(table).where("filename = '22-01'").count() == left < counts["2022-01"]


def test_repair_rewrites_damaged_months_only_and_then_finds_none(spark, small_dir):
    run = new_run(spark, "repair_test")
    table, rollup = run.table(TRIPS.name), run.table(ROLLUP_TABLE)
    catalog.create_table(spark, table)
    files = trip_candidates(spark, small_dir).where("filename in ('22-01', '22-02', '22-03', '22-09')")
    whole = files.where("filename in ('22-01', '22-02')").select(*TRIPS.names)
    catalog.append_rows(whole, table)
    catalog.append_rows(whole.where("filename = '22-02'").limit(5), table)
    before = catalog.current_files(spark, table)["22-01"]
    found = {r.filename: r for r in repair_table(spark, table, files, rollup).collect()}
    assert {k: (r.status, r.missing_rows > 0, r.surplus_rows) for k, r in found.items()} == {
        "22-01": ("intact", False, 0), "22-02": ("repaired", False, 5), "22-03": ("repaired", True, 0), "22-09": ("rejected", False, 0)}
    assert catalog.current_files(spark, table)["22-01"] == before
    assert_same_bag(spark.table(table).collect(), files.where("filename <> '22-09'").select(*TRIPS.names).collect())
    assert {r.status for r in repair_table(spark, table, files, rollup).collect()} == {"intact", "rejected"}


def test_content_ids_tell_values_apart():
    """Needs no table: the same text split differently, NULL and empty, and both zeros."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    rows = [("ab", "c", 0.0), ("a", "bc", 0.0), ("", None, 0.0), (None, "", 0.0), ("-", "", 0.0), ("ab", "c", -0.0), ("ab", "c", None)]
    df = spark.createDataFrame(rows, "a string, b string, x double")
    ids = [r[0] for r in df.select(content_id(df, df.columns)).collect()]
    assert ids[0] == ids[5] and len(set(ids)) == 6 and None not in ids


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pushed_records(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = crm_push_trips(spark, path)
    assert_same_bag(got.drop("external_id").collect(), duck(path).execute(PUSHED_RECORDS_SQL).fetchall())
    assert got.select("external_id").distinct().count() == got.count()


def test_pushing_again_adds_nothing_and_applied_changes_leave_none(spark, small_dir):
    rows = trips(spark, small_dir)
    table = new_run(spark, "push_test").table("records")
    crm_push.create_crm_table(spark, rows, table)
    march = (dt.date(2022, 3, 1), dt.date(2022, 3, 31))
    pushed = crm_push.push_days(spark, rows, table, *march)
    assert pushed == rows.where("to_date(tpep_pickup_datetime) between '2022-03-01' and '2022-03-31'").drop("source_file").distinct().count()
    assert crm_push.push_days(spark, rows.repartition(7), table, *march) == 0
    corrected = rows.where("fare_amount >= 0").withColumn("extra", F.coalesce("extra", F.lit(0.0)) + 1)
    changes = crm_push.crm_changes(corrected, read_target(spark, table, crm_push.RECORD)).checkpoint()
    assert crm_push.apply_changes(spark, table, changes) > 0
    assert crm_push.crm_changes(corrected, read_target(spark, table, crm_push.RECORD)).count() == 0


def test_resends_change_only_the_rows_sent_and_undelivered_refs_are_listed(spark, small_dir):
    sent, held = read(spark, small_dir, "trip_exports"), read(spark, small_dir, "crm_trips")
    once, twice = (export_outcomes(x, held) for x in (sent, sent.union(sent)))
    one, two = ({r.export_day: r for r in delivery_by_day(x).collect()} for x in (once, twice))
    assert all(two[d].rows_sent == 2 * r.rows_sent and two[d][2:] == r[2:] and r.refs_sent == sum(r[3:]) for d, r in one.items())
    assert undelivered(once).count() == sum(r.refs_missing + r.refs_stale for r in one.values())
    assert delivery_by_day(export_outcomes(sent.limit(0), held)).count() == 0


def test_statements_on_a_database_by_plain_names(spark):
    run = new_run(spark, "names")
    spark.range(3).write.saveAsTable(run.table("numbers"))
    before = spark.catalog.currentDatabase()
    total = catalog.run_sql(spark, "SELECT count(*) AS n FROM numbers WHERE id >= :least", {"least": 1}, run.database)
    assert total.first().n == 2
    spark.range(5).write.insertInto(run.table("numbers"))
    assert catalog.run_sql(spark, "SELECT count(*) AS n FROM numbers", None, run.database).first().n == 8
    with pytest.raises(AnalysisException):
        catalog.run_sql(spark, "SELECT wrong FROM numbers", None, run.database)
    assert spark.catalog.currentDatabase() == before
