"""Checks of a delivered month against plain Python versions of their rules."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from farebox.plans import delivery, raw, reports
from farebox.plans.raw import clean_trips_job
from tests.edge_rows import NAN, ROWS, edge_frame, ts

HOUR = dt.timedelta(hours=1)
START, END = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def raw_table(folder):
    return pq.read_table(os.path.join(folder, "yellow_trip_raw.parquet")).to_pandas()


@pytest.mark.parametrize("slice_rows", [7, 1000, 10**6])
def test_late_rows_are_behind_a_running_clock(spark, sf001, slice_rows):
    clock, found = None, defaultdict(lambda: [0, 0, 0, None])
    for vendor, pickup in raw_table(sf001)[["VendorID", "tpep_pickup_datetime"]].itertuples(index=False):
        own = found[None if pd.isna(vendor) else int(vendor)]
        own[0] += 1
        if pd.isna(pickup) or not START <= pickup < END:
            continue
        clock = pickup if clock is None else max(clock, pickup)
        lag = (clock - pickup).total_seconds()
        own[1], own[2], own[3] = own[1] + 1, own[2] + (lag > 3600), max(own[3] or 0, int(lag))
    got = delivery.late_arrivals(raw.read_raw(spark, os.path.join(sf001, "yellow_trip_raw.parquet")), slice_rows=slice_rows)
    assert rows_of(got) == sorted(((v, *x) for v, x in found.items()), key=str)


def test_gaps_are_runs_of_hours_without_trips(spark, odd_dir, sf001):
    for folder in (sf001, odd_dir):
        trips = raw_table(folder)
        stored = pq.read_table(os.path.join(folder, "stored_trips.parquet")).to_pandas()
        seen = defaultdict(set)
        for vendor in {*trips["VendorID"].dropna(), *stored["vendor_id"].dropna()}:
            seen[int(vendor)] = set()
        for vendor, pickup in trips[["VendorID", "tpep_pickup_datetime"]].dropna().itertuples(index=False):
            seen[int(vendor)].add(pickup.floor("h").to_pydatetime())
        want = []
        for vendor, hours in seen.items():
            at, begin = START, None
            while at <= END:
                empty = at < END and at not in hours
                if empty and begin is None:
                    begin = at
                if not empty and begin is not None:
                    want.append((vendor, begin, at, (at - begin) // HOUR))
                    begin = None
                at += HOUR
        assert rows_of(delivery.feed_gaps_job(spark, folder)) == sorted(want, key=str)


def test_a_vendor_that_stopped_has_one_gap(spark):
    stored = spark.createDataFrame([(6,), (None,)], "vendor_id int")
    got = rows_of(delivery.feed_gaps(edge_frame(spark, ROWS[:0]), stored))
    assert got == [(6, START, END, 744)]


def stored_frame(spark, rows):
    names = ["vendor_id", "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type", "pu_location_id", "do_location_id"]
    types = ["int", "int", *["double"] * 4, *["int"] * 3]
    return spark.createDataFrame(rows, ", ".join(map(" ".join, zip(names, types))))


def test_drift_is_the_largest_gap_between_distributions(spark):
    rng = np.random.default_rng(3)
    make = lambda n, shift: [
        (int(rng.integers(1, 4)), int(rng.integers(-1, 5)), float(rng.integers(0, 40)) + shift, float(rng.choice([1.5, 2.5, NAN])), None, 1.0, int(rng.integers(-1, 3)), int(rng.integers(1, 9)), int(10 + shift))
        for _ in range(n)
    ]
    old, new = make(300, 0), make(200, 5)
    got = {r.column_name: r for r in delivery.load_drift(stored_frame(spark, old), stored_frame(spark, new)).collect()}
    swapped = {r.column_name: r for r in delivery.load_drift(stored_frame(spark, new), stored_frame(spark, old)).collect()}
    same = delivery.load_drift(stored_frame(spark, old), stored_frame(spark, old)).collect()
    columns = ["vendor_id", "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type", "pu_location_id", "do_location_id"]
    assert set(got) == set(columns)
    for i, name in enumerate(columns):
        gone = {-1} if name in ("passenger_count", "payment_type") else set()
        a, b = ([r[i] for r in rows if r[i] is not None and r[i] == r[i] and r[i] not in gone] for rows in (old, new))
        assert (got[name].old_values, got[name].new_values, got[name].old_missing, got[name].new_missing) == (len(a), len(b), 300 - len(a), 200 - len(b))
        if not a:
            assert got[name].drift is None
            continue
        share = (lambda v, x: np.mean(np.array(v) <= x)) if name in delivery.AMOUNTS else (lambda v, x: np.mean(np.array(v) == x))
        gaps = [abs(share(a, x) - share(b, x)) for x in {*a, *b}]
        assert got[name].drift == pytest.approx(max(gaps) if name in delivery.AMOUNTS else sum(gaps) / 2, abs=1e-12)
        assert swapped[name].drift == pytest.approx(got[name].drift, abs=1e-12)
    assert got["do_location_id"].drift == 1
    assert all(r.drift in (0, None) for r in same)


def test_recovered_and_cleaned_trips_are_all_valid_ones_once(spark, sf001):
    cleaned, lost = clean_trips_job(spark, sf001), delivery.recover_merged_trips_job(spark, sf001)
    trips = raw.with_row_position(raw.read_raw(spark, os.path.join(sf001, "yellow_trip_raw.parquet")))
    valid = delivery.to_stored_columns(trips.where(delivery.fare_ok() & delivery.interval_ok())).distinct()
    assert lost.count() > 0 and lost.intersect(cleaned).count() == 0
    assert rows_of(lost.union(cleaned.distinct())) == rows_of(valid)


def test_a_trip_behind_an_invalid_first_row_is_recovered(spark):
    got = delivery.recover_merged_trips(edge_frame(spark).where("payment_type IS NOT NULL").withColumnRenamed("row_id", "row_position"))
    # Rows 1 and 18 follow valid trips with their keys, row 4 follows a refund.
    assert sorted(r.do_location_id for r in got.collect()) == [2, 4, 18]


def brute_progress(trips):
    hours = defaultdict(lambda: [0, 0.0])
    valid = [(a, b) for a, b in trips if a and b and a < b]
    for at in {x for pair in valid for x in pair}:
        for hour in [at.replace(minute=0, second=0, microsecond=0)]:
            hours[hour][0] = max(hours[hour][0], sum(a <= at < b for a, b in valid))
    for a, b in valid:
        hour = a.replace(minute=0, second=0, microsecond=0)
        while hour < b:
            hours[hour][0] = max(hours[hour][0], sum(x <= hour < y for x, y in valid))
            hours[hour][1] += (min(b, hour + HOUR) - max(a, hour)) / HOUR
            hour += HOUR
    return {h: (n, x) for h, (n, x) in hours.items() if n}


def test_trips_in_progress(spark, sf001):
    built = [
        ("2026-01-05 10:10:00", "2026-01-05 10:20:00"), ("2026-01-05 10:20:00", "2026-01-05 10:30:00"), ("2026-01-05 10:20:00", "2026-01-05 10:30:00"),
        ("2026-01-05 10:50:00", "2026-01-05 14:00:00"), ("2026-01-05 11:00:00", "2026-01-05 11:00:00"), ("2026-01-05 12:00:00", "2026-01-05 11:00:00"),
        (None, "2026-01-05 11:00:00"), ("2026-01-05 11:00:00", None), ("2025-03-09 01:30:00", "2025-03-09 03:10:00"),
    ]
    built = [(ts(a), ts(b)) for a, b in built]
    stored = pq.read_table(os.path.join(sf001, "stored_trips.parquet")).to_pandas()[["pickup_datetime", "dropoff_datetime"]]
    for trips in (built, [(a.to_pydatetime(), b.to_pydatetime()) for a, b in stored.itertuples(index=False)]):
        df = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
        got = {r.hour_start: (r.peak_trips, r.trip_hours) for r in reports.trips_in_progress(df).collect()}
        want = brute_progress(trips)
        assert got.keys() == want.keys()
        for hour, (most, time) in want.items():
            assert got[hour][0] == most and got[hour][1] == pytest.approx(time)
