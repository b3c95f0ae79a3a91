"""The JDBC sink raises on a failed write; no database is started here."""

from __future__ import annotations

import pytest

from farebox.sources.jdbc import read_jdbc, write_jdbc


def test_a_failed_write_raises(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, label string")
    # A made-up URL with no driver behind it: the write must fail loudly.
    with pytest.raises(Exception, match="(?i)driver"):
        write_jdbc(df, "jdbc:farebox-missing://nowhere/db", "yellow_taxi_trips", {"user": "u", "password": "p"})
    with pytest.raises(Exception, match="(?i)driver"):
        read_jdbc(spark, "jdbc:farebox-missing://nowhere/db", "yellow_taxi_trips", {"user": "u", "password": "p"}).count()
