"""Tables that outlive their process, and the monthly run over them."""

import os
import subprocess
import sys

import pytest

from farebox.plans import monthly, raw, reports
from farebox.schema import STORED_SCHEMA
from farebox.sources.lasting import read_lasting, replace_lasting, table_parts
from tests.test_delivery import rows_of


def test_reports_come_from_the_table_that_another_process_left(spark, sf001, odd_dir):
    got = rows_of(monthly.monthly_load_and_reports_job(spark, sf001))
    trips = raw.clean_trips_job(spark, sf001)
    assert [(r[1], r[2]) for r in got if r[0] == "top_pickup_zones"] == sorted((str(z), n) for z, n in map(tuple, reports.top_pickup_zones(trips).collect()))
    assert {r[1]: r[3:5] + r[2:3] for r in got if r[0] == "hourly_fare_tip"} == {str(r[0]): tuple(r[1:]) for r in reports.hourly_fare_tip(trips).collect()}
    assert {(r[1], r[2], r[5]) for r in got if r[0] == "payment_type_breakdown"} == set(map(tuple, reports.payment_type_breakdown(trips).collect()))
    # The odd month has an unusable payment type: its load fails, and the table stays.
    with pytest.raises(RuntimeError, match="payment_type is NULL"):
        monthly.monthly_load_and_reports_job(spark, odd_dir)
    place = os.path.join(monthly.shared_dir(spark), "tables")
    assert rows_of(monthly.standing_reports(read_lasting(spark, place, monthly.LOAD_TABLE, STORED_SCHEMA))) == got


def test_a_refresh_replaces_one_month_only(spark, sf001, odd_dir, scratch_dir):
    place, path = scratch_dir, os.path.join(sf001, "yellow_trip_raw.parquet")
    cleaned = raw.clean_trips_job(spark, sf001)
    stored = spark.read.parquet(os.path.join(sf001, "stored_trips.parquet"))
    undated = stored.limit(2).selectExpr(*(f"CAST(NULL AS timestamp_ntz) {c}" if c == "pickup_datetime" else c for c in stored.columns))
    partial = cleaned.where("pickup_datetime BETWEEN '2026-01-02' AND '2026-01-03'")  # an earlier delivery of the month
    old = stored.union(undated).union(partial)
    replace_lasting(old, place, "trips", STORED_SCHEMA, "pickup_datetime")
    in_month = "pickup_datetime >= '2026-01-01' AND pickup_datetime < '2026-02-01'"
    want = rows_of(old.where(f"NOT coalesce({in_month}, false)").union(cleaned.where(in_month)))
    for _ in range(2):  # a repeated delivery changes nothing
        counts = monthly.refresh_month(spark, path, place, "trips")
        assert counts == (spark.read.parquet(path).count(), cleaned.count())
        assert rows_of(read_lasting(spark, place, "trips", STORED_SCHEMA)) == want
        assert rows_of(read_lasting(spark, place, "trips" + monthly.OUTSIDE, STORED_SCHEMA)) == rows_of(cleaned.where(f"NOT ({in_month})"))
    with pytest.raises(Exception, match="payment_type is NULL"):
        monthly.refresh_month(spark, os.path.join(odd_dir, "yellow_trip_raw.parquet"), place, "trips")
    assert rows_of(read_lasting(spark, place, "trips", STORED_SCHEMA)) == want


def test_a_table_never_written_is_an_error_and_an_empty_one_is_not(spark, scratch_dir):
    assert table_parts(spark, scratch_dir, "trips") == {}
    with pytest.raises(ValueError, match="no table trips"):
        read_lasting(spark, scratch_dir, "trips", STORED_SCHEMA)
    replace_lasting(spark.createDataFrame([], STORED_SCHEMA), scratch_dir, "trips", STORED_SCHEMA, "pickup_datetime")
    assert read_lasting(spark, scratch_dir, "trips", STORED_SCHEMA).count() == 0
