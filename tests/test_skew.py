"""One key holding a third of the rows: results stay exact and the dedup stays map-side combined."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.operators.cleaning import cleaning_counts, clean_trips, clean_trips_by_position, rejected_rows
from farebox.operators.sketches import heavy_hitters
from farebox.plans.reports import top_pickup_zones
from tests.edge_rows import SCHEMA


def hot_raw(spark, n=30_000):
    # made-up trips: every third row repeats one (vendor, pickup) key
    base = dt.datetime(2026, 1, 5, 7, 0, 0)
    ids = spark.range(n).repartition(6)
    hot = F.col("id") % 3 == 0
    pickup = F.when(hot, F.lit(base)).otherwise(F.lit(base) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("id")))
    return ids.select(
        F.col("id").alias("row_id"),
        F.lit(1).cast("int").alias("VendorID"),
        pickup.cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        (pickup + F.expr("INTERVAL 10 MINUTES")).cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        F.lit(1.0).alias("passenger_count"),
        F.lit(2.0).alias("trip_distance"),
        F.when(F.col("id") == 0, F.lit(-1.0)).otherwise(F.lit(12.5)).alias("fare_amount"),
        F.lit(2.0).alias("tip_amount"),
        F.lit(15.0).alias("total_amount"),
        F.lit(1).cast("long").alias("payment_type"),
        F.when(hot, F.lit(161)).otherwise((F.col("id") % 200).cast("int")).alias("PULocationID"),
        F.lit(5).cast("int").alias("DOLocationID"),
    ).select([F.col(f.name).cast(f.dataType) for f in SCHEMA.fields])


def test_hot_key_results_are_exact(spark):
    df = hot_raw(spark)
    n = 30_000
    cold = n - n // 3
    # the hot key's first row (row 0) has a bad fare, so the whole key is gone
    assert clean_trips(df, order_by=["row_id"]).count() == cold
    by_position = clean_trips_by_position(df, position="row_id")
    assert by_position.count() == cold
    assert by_position.exceptAll(clean_trips(df, order_by=["row_id"])).count() == 0
    assert tuple(cleaning_counts(df, position="row_id").first()) == (n, cold + 1, cold, cold)
    reasons = {r.reject_reason: r["count"] for r in rejected_rows(df, position="row_id").groupBy("reject_reason").count().collect()}
    assert reasons == {"duplicate_key": n // 3 - 1, "bad_fare": 1}
    top = top_pickup_zones(clean_trips(df, order_by=["row_id"])).first()
    assert top.pu_location_id != 161
    est = {r.PULocationID: r.estimated_count for r in heavy_hitters(df, "PULocationID", counters=50).collect()}
    assert abs(est[161] - n // 3) <= n / 51
