"""Jobs without SQL statements, checked against brute-force versions of their definitions."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farebox.plans import raw, reports


def test_table_shape(spark, sf01):
    r = raw.table_shape_job(spark, sf01).first()
    meta = pq.read_metadata(os.path.join(sf01, "yellow_trip_raw.parquet"))
    assert (r.row_count, r.column_count) == (meta.num_rows, meta.num_columns)


def test_approx_hourly_median_ranks(spark, sf01):
    stored = spark.read.parquet(os.path.join(sf01, "stored_trips.parquet"))
    pdf = stored.select("pickup_datetime", "fare_amount").toPandas()
    pdf["h"] = pdf["pickup_datetime"].dt.hour
    for r in reports.approx_hourly_fare_median(stored).collect():
        fares = np.sort(pdf.loc[pdf["h"] == r.pickup_hours, "fare_amount"].dropna().to_numpy())
        n = len(fares)
        assert r.trip_count == int((pdf["h"] == r.pickup_hours).sum())
        for q, v in [(0.5, r.median_fare), (0.9, r.p90_fare)]:
            assert v in set(fares)
            lo, hi = np.searchsorted(fares, v, "left"), np.searchsorted(fares, v, "right")
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_hourly_by_month_sums_to_hourly_of_both_months(spark, sf01):
    by_month = raw.hourly_fare_tip_by_month_job(spark, sf01)
    stored = spark.read.parquet(os.path.join(sf01, "stored_trips.parquet"))
    both = stored.unionByName(raw.clean_trips_job(spark, sf01))
    hourly = {r.pickup_hours: r.trip_count for r in reports.hourly_fare_tip(both).collect()}
    summed = by_month.groupBy("pickup_hours").agg(F.sum("trip_count").alias("n"))
    assert {r.pickup_hours: r.n for r in summed.collect()} == hourly
    months = {r.pickup_month for r in by_month.select("pickup_month").distinct().collect()}
    assert dt.date(2025, 12, 1) in months and dt.date(2026, 1, 1) in months
