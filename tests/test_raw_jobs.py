"""Order-dependent raw-file jobs against brute-force pandas versions of their rules."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from farebox.plans import raw


def raw_pandas(data_dir):
    df = pq.read_table(os.path.join(data_dir, "yellow_trip_raw.parquet")).to_pandas()
    df["row_position"] = np.arange(len(df))
    return df


def key_of(df):
    v = df["VendorID"].astype("Int64").astype(str)
    t = df["tpep_pickup_datetime"].astype(str)
    return v + "|" + t


def brute_outcomes(df):
    first = ~key_of(df).duplicated(keep="first")
    fare = df["fare_amount"]
    fare_ok = fare.notna() & (fare > 0)
    interval_ok = (df["tpep_pickup_datetime"] < df["tpep_dropoff_datetime"]).fillna(False)
    reason = np.where(~first, "duplicate_key", np.where(~fare_ok, "bad_fare", np.where(~interval_ok, "bad_interval", None)))
    return first, fare_ok, interval_ok, reason


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root

    d = os.path.join(data_root(), request.param)
    if not os.path.isdir(d):
        pytest.skip("missing tables")
    return d


def test_cleaning_row_counts(spark, data_dir):
    df = raw_pandas(data_dir)
    first, fare_ok, interval_ok, _ = brute_outcomes(df)
    want = (len(df), int(first.sum()), int((first & fare_ok).sum()), int((first & fare_ok & interval_ok).sum()))
    assert tuple(raw.cleaning_row_counts_job(spark, data_dir).first()) == want


def test_rejected_trips(spark, data_dir):
    df = raw_pandas(data_dir)
    _, _, _, reason = brute_outcomes(df)
    want = {int(p): r for p, r in zip(df["row_position"], reason) if r is not None}
    got = {r.row_position: r.reject_reason for r in raw.rejected_trips_job(spark, data_dir).collect()}
    assert got == want


def test_clean_and_dedup_keep_the_first_rows(spark, data_dir):
    df = raw_pandas(data_dir)
    first, fare_ok, interval_ok, _ = brute_outcomes(df)
    kept = df[first & fare_ok & interval_ok]
    if kept["payment_type"].isna().any():
        with pytest.raises(Exception, match="payment_type is NULL"):
            raw.clean_trips_job(spark, data_dir).collect()
        return
    got = raw.clean_trips_job(spark, data_dir).toPandas()
    assert len(got) == len(kept)
    merged = got.merge(
        kept.assign(vendor_id=kept["VendorID"].astype("Int64"), pickup_datetime=kept["tpep_pickup_datetime"]),
        on=["pickup_datetime"],
        how="inner",
        suffixes=("", "_raw"),
    )
    merged = merged[merged["vendor_id"].astype("Int64").astype(str) == merged["vendor_id_raw"].astype("Int64").astype(str)]
    assert len(merged) == len(kept)
    assert np.allclose(merged["fare_amount"], merged["fare_amount_raw"])
    dedup = raw.dedup_raw_trips_job(spark, data_dir)
    assert dedup.count() == int(first.sum())
    assert dedup.count() == dedup.select("VendorID", "tpep_pickup_datetime").distinct().count()


def test_duplicate_keys(spark, data_dir):
    df = raw_pandas(data_dir)
    k = key_of(df)
    cols = [c for c in df.columns if c != "row_position"]
    whole = df[cols].astype(str).agg("|".join, axis=1)
    g = pd.DataFrame({"k": k, "whole": whole, "pos": df["row_position"]}).groupby("k")
    want = {}
    for key, part in g:
        if len(part) >= 2:
            want[key] = (len(part), part["whole"].nunique(), int(part["pos"].min()))
    got = raw.duplicate_trip_keys_job(spark, data_dir).toPandas()
    got_k = key_of(got)
    got_map = {kk: (r.row_count, r.distinct_rows, r.first_position) for kk, r in zip(got_k, got.itertuples())}
    assert got_map == want


def test_preview_and_null_counts(spark, data_dir):
    df = raw_pandas(data_dir)
    prev = [r.row_position for r in raw.preview_raw_trips_job(spark, data_dir).collect()]
    n = len(df)
    assert prev == sorted(set(list(range(min(5, n))) + list(range(max(0, n - 5), n))))
    counts = {r.column_name: (r.null_count, r.nan_count, r.row_count) for r in raw.raw_null_counts_job(spark, data_dir).collect()}
    for c in df.columns:
        if c == "row_position":
            continue
        col = df[c]
        if pd.api.types.is_float_dtype(col):
            nan = int(np.isnan(col.to_numpy(dtype=float, na_value=np.nan)).sum())
            arrow_nulls = pq.read_table(os.path.join(data_dir, "yellow_trip_raw.parquet"), columns=[c]).column(c).null_count
            assert counts[c] == (arrow_nulls, nan - arrow_nulls, n)
        else:
            assert counts[c] == (int(col.isna().sum()), 0, n)


def test_pickup_month_counts(spark, data_dir):
    df = raw_pandas(data_dir)
    first, fare_ok, interval_ok, _ = brute_outcomes(df)
    month = df["tpep_pickup_datetime"].dt.to_period("M").astype(str)
    want = {}
    for m, kept in zip(month, first & fare_ok & interval_ok):
        m = None if m == "NaT" else m + "-01"
        raw_n, clean_n = want.get(m, (0, 0))
        want[m] = (raw_n + 1, clean_n + int(kept))
    got = {(None if r.pickup_month is None else str(r.pickup_month)): (r.raw_rows, r.clean_rows)
           for r in raw.pickup_month_counts_job(spark, data_dir).collect()}
    assert got == want


def test_profile_raw_matches_pandas(spark, data_dir):
    df = raw_pandas(data_dir)
    got = {r.column_name: r for r in raw.profile_raw_trips_job(spark, data_dir).collect()}
    for c in raw.RAW_PROFILE_COLUMNS:
        s = df[c].astype(float).dropna()
        d = s.describe()
        r = got[c]
        assert r["count"] == int(d["count"])
        for ours, theirs in [("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"), ("p50", "50%"), ("p75", "75%"), ("max", "max")]:
            assert math.isclose(r[ours], d[theirs], rel_tol=1e-9, abs_tol=1e-9)


def test_split_files_give_the_same_survivors(spark, scratch_dir, sf001):
    table = pq.read_table(os.path.join(sf001, "yellow_trip_raw.parquet"))
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    step = math.ceil(table.num_rows / 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"), row_group_size=97)
    whole = raw.clean_trips_job(spark, sf001)
    for max_bytes in ["4096", "128MB"]:
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        try:
            split = raw.cleaned_from_files(spark, folder)
            assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_missing_column_is_named(spark, scratch_dir, sf001):
    table = pq.read_table(os.path.join(sf001, "yellow_trip_raw.parquet")).drop(["tip_amount"])
    path = os.path.join(scratch_dir, "no_tip.parquet")
    pq.write_table(table, path)
    with pytest.raises(ValueError, match="tip_amount"):
        raw.cleaned_from_files(spark, path)
    report = {r.column_name: (r.present, r.usable) for r in raw.raw_schema_report(spark, spark.read.parquet(path).schema).collect()}
    assert report["tip_amount"] == (False, False) and report["fare_amount"] == (True, True)


def test_positions_run_across_files(spark, scratch_dir, sf001):
    table = pq.read_table(os.path.join(sf001, "yellow_trip_raw.parquet"))
    folder = os.path.join(scratch_dir, "parts")
    os.makedirs(folder)
    step = math.ceil(table.num_rows / 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    whole = raw.quarantine(raw.read_raw(spark, os.path.join(sf001, "yellow_trip_raw.parquet")))
    split = raw.quarantine(raw.read_raw(spark, folder))
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
    assert [r.row_position for r in raw.preview_rows(raw.with_row_position(raw.read_raw(spark, folder))).collect()] == [
        0, 1, 2, 3, 4, table.num_rows - 5, table.num_rows - 4, table.num_rows - 3, table.num_rows - 2, table.num_rows - 1
    ]
