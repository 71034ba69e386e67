"""The physical plans keep the properties the jobs rely on at scale."""

import os

from farebox.plans import raw, reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_dedup_is_one_exchange_with_partial_limit(spark):
    from farebox.operators.cleaning import clean_trips
    from tests.edge_rows import edge_frame

    p = plan_of(clean_trips(edge_frame(spark), order_by=["row_id"]))
    assert p.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in p and "Partial" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_file_dedup_can_spill_and_filters_before_the_wide_shuffle(spark, sf001):
    p = plan_of(raw.clean_trips_job(spark, sf001))
    assert "LeftSemi" in p and "partial_min" in p
    assert "ShuffledHashJoin" not in p  # a forced in-memory table could not spill
    assert "Python" not in p
    # the wide side is filtered by the fare and interval rules before its exchange
    wide = p[p.index("LeftSemi"):]
    assert wide.index("Filter") < wide.index("FileScan")


def test_top_ten_is_take_ordered(spark, sf001):
    p = plan_of(reports.top_pickup_zones_job(spark, sf001))
    assert "TakeOrderedAndProject" in p


def test_reports_aggregate_map_side_and_prune_columns(spark, sf001):
    df = reports.hourly_fare_tip_job(spark, sf001)
    p = plan_of(df)
    assert "HashAggregate" in p and "partial_" in p
    assert "fare_amount" in p and "vendor_id" not in p.split("ReadSchema")[-1]
    assert "Python" not in p


def test_borough_flow_aggregates_before_the_lookup_join(spark, sf001):
    p = plan_of(reports.borough_flow_counts_job(spark, sf001))
    assert "BroadcastHashJoin" in p
    join_at = p.index("BroadcastHashJoin")
    assert "HashAggregate" in p[join_at:]


def test_data_dir_layout(sf001):
    assert os.path.exists(os.path.join(sf001, "yellow_trip_raw.parquet"))
