"""Relations that must hold between jobs, and a randomized check of the cleaning."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_trips
from farebox.plans import raw, reports
from tests.edge_rows import edge_frame


def test_quarantine_and_stage_counts_agree(spark, sf01):
    counts = raw.cleaning_row_counts_job(spark, sf01).first()
    rejected = {r.reject_reason: r["count"] for r in raw.rejected_trips_job(spark, sf01).groupBy("reject_reason").count().collect()}
    clean = raw.clean_trips_job(spark, sf01).count()
    assert sum(rejected.values()) + clean == counts.raw_rows
    assert rejected.get("duplicate_key", 0) == counts.raw_rows - counts.after_dedup
    assert rejected.get("bad_fare", 0) == counts.after_dedup - counts.after_fare_filter
    assert rejected.get("bad_interval", 0) == counts.after_fare_filter - counts.after_interval_filter
    assert counts.after_interval_filter == clean


def test_breakdowns_sum_to_the_same_counts(spark, sf01):
    stored = spark.read.parquet(f"{sf01}/stored_trips.parquet")
    n = stored.count()
    hourly = {r.pickup_hours: r.trip_count for r in reports.hourly_fare_tip(stored).collect()}
    by_zone = reports.pickup_zone_hourly_counts(stored).groupBy("pickup_hours").agg(F.sum("trip_count").alias("n"))
    assert {r.pickup_hours: r.n for r in by_zone.collect()} == hourly
    by_day = reports.hourly_fare_tip_by_weekday(stored).groupBy("pickup_hours").agg(F.sum("trip_count").alias("n"))
    assert {r.pickup_hours: r.n for r in by_day.collect()} == hourly
    assert sum(r.total_trips for r in reports.payment_type_breakdown(stored).collect()) == n
    assert sum(r.trip_count for r in reports.borough_flow_counts(stored, spark.read.parquet(f"{sf01}/taxi_zones.parquet")).collect()) == n
    shares = [r.share for r in reports.passenger_count_distribution(stored).collect()]
    assert math.isclose(sum(shares), 1.0, rel_tol=1e-12)
    morning = reports.weekday_morning_trips(stored).groupBy("pu_location_id").count()
    morning = {r.pu_location_id: r["count"] for r in morning.collect()}
    for r in reports.top_pickup_zones(stored).collect():
        assert morning[r.pu_location_id] == r.trip_count


BASE = dt.datetime(2026, 1, 5, 6, 0, 0)

row = st.tuples(
    st.sampled_from([1, 2, None]),
    st.sampled_from([0, 1, 2, None]),
    st.sampled_from([-5, 0, 5, 30, None]),
    st.sampled_from([-1.0, 0.0, 7.5, 12.25, float("nan"), None]),
    st.sampled_from([1.0, 2.5, None, float("nan"), 0.0]),
    st.sampled_from([1, 2, 4, 5]),
)


def brute_clean(rows):
    seen, kept = set(), []
    for i, (v, minute, dur, fare, pax, pay) in enumerate(rows):
        pickup = None if minute is None else BASE + dt.timedelta(minutes=minute)
        key = (v, pickup)
        if key in seen:
            continue
        seen.add(key)
        dropoff = None if pickup is None or dur is None else pickup + dt.timedelta(minutes=dur)
        if fare is None or math.isnan(fare) or fare <= 0:
            continue
        if pickup is None or dropoff is None or not pickup < dropoff:
            continue
        p = -1 if pax is None or math.isnan(pax) else int(math.floor(pax + 0.5))
        kept.append((v, pickup, fare, p))
    return sorted(kept, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_cleaning_matches_a_row_by_row_model(spark, rows):
    data = []
    for i, (v, minute, dur, fare, pax, pay) in enumerate(rows):
        pickup = None if minute is None else (BASE + dt.timedelta(minutes=minute)).isoformat(sep=" ")
        dropoff = None if minute is None or dur is None else (BASE + dt.timedelta(minutes=minute + dur)).isoformat(sep=" ")
        data.append((i, v, pickup, dropoff, pax, 1.0, fare, 0.5, 10.0, pay, 100, 200))
    cleaned = clean_trips(edge_frame(spark, data), order_by=["row_id"])
    got = sorted(
        ((r.vendor_id, r.pickup_datetime, r.fare_amount, r.passenger_count) for r in cleaned.collect()), key=repr
    )
    assert got == brute_clean(rows)
    again = clean_trips(edge_frame(spark, data).repartition(3), order_by=["row_id"])
    assert again.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(again).count() == 0
