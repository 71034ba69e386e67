import pytest
from pyspark.sql import functions as F

from farebox.functions import finish_rounded_mean, mean_parts
from farebox.operators.cleaning import (
    cleaning_counts,
    clean_trips,
    dedup_keep_first,
    fare_ok,
    interval_ok,
    rejected_rows,
)
from farebox.operators.profiling import profile_numeric
from farebox.plans.reports import hourly_fare_tip, payment_type_breakdown, top_pickup_zones
from farebox.schema import RAW_KEY, STORED_SCHEMA
from tests.edge_rows import ROWS, SCHEMA, edge_frame


def survivors(df):
    first = dedup_keep_first(df, RAW_KEY, ["row_id"])
    return first.filter(fare_ok() & interval_ok())


def test_rule_order_and_sentinels(spark):
    df = edge_frame(spark)
    kept = survivors(df).select(
        "row_id", F.when(F.col("passenger_count").isNull() | F.isnan("passenger_count"), -1)
        .otherwise(F.col("passenger_count")).cast("int")
    )
    assert sorted(map(tuple, kept.collect())) == [(0, 1), (2, -1), (12, 0), (13, -1), (14, 1), (15, -1), (16, 3), (17, 1)]
    stored = clean_trips(df, order_by=["row_id"])
    assert stored.schema == STORED_SCHEMA
    assert sorted((r.passenger_count for r in stored.collect())) == sorted([1, -1, 0, -1, 1, -1, 3, 1])
    null_vendor = stored.filter(F.col("vendor_id").isNull()).collect()
    assert len(null_vendor) == 1 and null_vendor[0].fare_amount == 15.0


def test_stage_counts(spark):
    df = edge_frame(spark)
    row = cleaning_counts(df, position="row_id").first()
    assert tuple(row) == (19, 16, 12, 8)


def test_rejected_reasons_cover_the_rest(spark):
    df = edge_frame(spark)
    rej = {r.row_id: r.reject_reason for r in rejected_rows(df, position="row_id").collect()}
    assert rej == {
        1: "duplicate_key", 4: "duplicate_key", 18: "duplicate_key",
        3: "bad_fare", 5: "bad_fare", 6: "bad_fare", 7: "bad_fare",
        8: "bad_interval", 9: "bad_interval", 10: "bad_interval", 11: "bad_interval",
    }


def test_reports_on_edge_rows(spark):
    trips = clean_trips(edge_frame(spark), order_by=["row_id"])
    assert [tuple(r) for r in top_pickup_zones(trips).collect()] == [(100, 2), (50, 1), (200, 1)]
    assert [tuple(r) for r in hourly_fare_tip(trips).collect()] == [
        (5, 0.01, 0.0, 1), (6, 10.08, 1.01, 2), (8, 45.0, 4.0, 2), (9, 17.5, 1.5, 2), (10, 30.0, 0.0, 1)
    ]
    assert [tuple(r) for r in payment_type_breakdown(trips).collect()] == [
        ("Credit card", 3, 2.33), ("Unknown", 2, 12.5), ("Cash", 1, 4.0), ("Dispute", 1, 0.0), ("No charge", 1, 5.0)
    ]


def test_cleaning_is_idempotent_on_its_keys(spark):
    df = edge_frame(spark)
    once = dedup_keep_first(df, RAW_KEY, ["row_id"])
    twice = dedup_keep_first(once, RAW_KEY, ["row_id"])
    assert once.count() == twice.count() == once.select(*RAW_KEY).distinct().count()


def test_null_payment_type_fails(spark):
    rows = [r for r in ROWS if r[0] == 0]
    bad = [(99, 3, "2026-01-07 06:00:00", "2026-01-07 06:10:00", 1.0, 1.0, 10.0, 1.0, 11.0, None, 100, 1)]
    df = edge_frame(spark, rows + bad)
    with pytest.raises(Exception, match="payment_type"):
        clean_trips(df, order_by=["row_id"]).collect()
    ok = clean_trips(df, order_by=["row_id"], payment_on_null=-1).collect()
    assert sorted(r.payment_type for r in ok) == [-1, 1]


def test_payment_type_overflow_fails(spark):
    bad = [(0, 1, "2026-01-07 06:00:00", "2026-01-07 06:10:00", 1.0, 1.0, 10.0, 1.0, 11.0, 3_000_000_000, 100, 1)]
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        clean_trips(edge_frame(spark, bad), order_by=["row_id"]).collect()


def test_fractional_passengers_round_half_up(spark):
    rows = [
        (0, 1, "2026-01-07 06:00:00", "2026-01-07 06:10:00", 1.5, 1.0, 10.0, 1.0, 11.0, 1, 100, 1),
        (1, 1, "2026-01-07 07:00:00", "2026-01-07 07:10:00", 2.5, 1.0, 10.0, 1.0, 11.0, 1, 100, 1),
    ]
    got = sorted(r.passenger_count for r in clean_trips(edge_frame(spark, rows), order_by=["row_id"]).collect())
    assert got == [2, 3]


def test_exact_decimal_mean(spark):
    df = spark.createDataFrame([(0.01,), (0.06,)], "x double")
    assert df.agg(*mean_parts("x", "m")).select(finish_rounded_mean("m")).first()[0] == 0.04
    neg = spark.createDataFrame([(-0.01,), (-0.06,)], "x double")
    assert neg.agg(*mean_parts("x", "m")).select(finish_rounded_mean("m")).first()[0] == -0.04
    empty = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert empty.agg(*mean_parts("x", "m")).select(finish_rounded_mean("m")).first()[0] is None


def test_profile_interpolates_and_skips_missing(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "v double")
    r = profile_numeric(df, ["v"]).first()
    assert r["count"] == 4 and r["mean"] == 2.5 and r["min"] == 1.0 and r["max"] == 4.0
    assert abs(r["std"] - 1.290994) < 1e-6
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 3.25)
    empty = profile_numeric(df.limit(0), ["v"]).first()
    assert empty["count"] == 0 and empty["mean"] is None and empty["p50"] is None


def test_top_ten_breaks_ties_on_zone(spark):
    rows = [(i, 1, f"2026-01-05 07:{i:02d}:00", f"2026-01-05 07:{i:02d}:30", 1.0, 1.0, 10.0, 1.0, 11.0, 1, 100 + i, 1)
            for i in range(12)]
    trips = clean_trips(edge_frame(spark, rows), order_by=["row_id"])
    assert [r.pu_location_id for r in top_pickup_zones(trips).collect()] == list(range(100, 110))


def test_empty_input_keeps_schemas(spark):
    trips = clean_trips(spark.createDataFrame([], SCHEMA), order_by=["row_id"])
    assert trips.count() == 0
    assert top_pickup_zones(trips).columns == ["pu_location_id", "trip_count"]
    assert hourly_fare_tip(trips).count() == 0
    assert payment_type_breakdown(trips).columns == ["payment_type_name", "total_trips", "average_trip_distance"]
    assert tuple(cleaning_counts(spark.createDataFrame([], SCHEMA), position="row_id").first()) == (0, 0, 0, 0)


def test_exact_quantiles_match_numpy_across_slices(spark):
    import numpy as np

    from farebox.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(5)
    rows = [("a", float(x)) for x in rng.integers(0, 50, 997)] + [("b", float(x)) for x in rng.normal(size=31)]
    rows += [("c", 7.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    for slices, limit in ((1, 0), (3, 0), (16, 0), (None, 10**6)):
        got = {r.g: r.quantiles for r in exact_quantiles(df, "g", "v", qs, slices=slices, single_task_limit=limit).collect()}
        for g in "abc":
            vals = np.array([v for k, v in rows if k == g and v is not None])
            assert np.allclose(got[g], np.quantile(vals, qs), rtol=0, atol=1e-12)


def test_conform_schema_rounds_and_nulls(spark):
    from pyspark.sql import types as T

    from farebox.functions import round_half_up
    from farebox.sources.tables import conform_schema

    df = spark.createDataFrame([(1.5, 2.0), (2.5, float("nan")), (None, 1.0)], "a double, b double")
    schema = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.DoubleType())])
    got = [tuple(r) for r in conform_schema(df, schema).collect()]
    assert got == [(2, 2.0), (3, None), (None, 1.0)]
    vals = spark.createDataFrame([(1.005,), (10.075,), (-1.005,)], "x double")
    assert [r[0] for r in vals.select(round_half_up("x")).collect()] == [1.01, 10.08, -1.01]
