"""Stored-trip reports against their DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from farebox.plans import raw, reports

CASES = [
    ("top_pickup_zones", reports.top_pickup_zones_job, reports.TOP_PICKUP_ZONES_SQL),
    ("top_dropoff_zones", reports.top_dropoff_zones_job, reports.TOP_DROPOFF_ZONES_SQL),
    ("top_pickup_zones_named", reports.top_pickup_zones_named_job, reports.TOP_PICKUP_ZONES_NAMED_SQL),
    ("top_routes", reports.top_routes_job, reports.TOP_ROUTES_SQL),
    ("weekday_morning_trips", reports.weekday_morning_trips_job, reports.WEEKDAY_MORNING_TRIPS_SQL),
    ("hourly_fare_tip", reports.hourly_fare_tip_job, reports.HOURLY_FARE_TIP_SQL),
    ("hourly_fare_tip_by_weekday", reports.hourly_fare_tip_by_weekday_job, reports.HOURLY_FARE_TIP_BY_WEEKDAY_SQL),
    ("pickup_zone_hourly_counts", reports.pickup_zone_hourly_counts_job, reports.PICKUP_ZONE_HOURLY_COUNTS_SQL),
    ("daily_trip_summary", reports.daily_trip_summary_job, reports.DAILY_TRIP_SUMMARY_SQL),
    ("payment_type_breakdown", reports.payment_type_breakdown_job, reports.PAYMENT_TYPE_BREAKDOWN_SQL),
    ("payment_breakdown_by_vendor", reports.payment_breakdown_by_vendor_job, reports.PAYMENT_BREAKDOWN_BY_VENDOR_SQL),
    ("payment_distance_profile", reports.payment_distance_profile_job, reports.PAYMENT_DISTANCE_PROFILE_SQL),
    ("passenger_count_distribution", reports.passenger_count_distribution_job, reports.PASSENGER_COUNT_DISTRIBUTION_SQL),
    ("borough_flow_counts", reports.borough_flow_counts_job, reports.BOROUGH_FLOW_COUNTS_SQL),
    ("profile_stored_trips", reports.profile_stored_trips_job, reports.PROFILE_STORED_TRIPS_SQL),
    ("validate_stored_trips", reports.validate_stored_trips_job, reports.VALIDATE_STORED_TRIPS_SQL),
    ("airport_trip_summary", reports.airport_trip_summary_job, reports.AIRPORT_TRIP_SUMMARY_SQL),
    ("store_and_fwd_flag_quality", raw.store_and_fwd_flag_quality_job, raw.STORE_AND_FWD_FLAG_QUALITY_SQL),
    ("hourly_trip_speed", reports.hourly_trip_speed_job, reports.HOURLY_TRIP_SPEED_SQL),
]


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("stored_trips", "taxi_zones", "yellow_trip_raw"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, job, sql, folder):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = canon(job(spark, data_dir).collect())
    want = canon(duck(data_dir, sql))
    assert got == want
