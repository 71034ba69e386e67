"""Approximate reports within their stated bounds; flow rank against an exact solve."""

import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farebox.operators.graph import stationary_ranks
from farebox.operators.sketches import heavy_hitters
from farebox.plans import raw, reports


def test_heavy_hitters_error_bound_on_skewed_keys(spark):
    # one key holds a third of the rows, the rest spread over many keys
    n = 60_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise((F.col("id") * 7919) % 5000).cast("int").alias("k")
    ).repartition(6)
    est = {r.k: r.estimated_count for r in heavy_hitters(df, "k", counters=200).collect()}
    exact = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    bound = n / 201
    assert est[7] <= exact[7] and exact[7] - est[7] <= bound
    for k, v in est.items():
        assert v <= exact[k] and exact[k] - v <= bound


def test_approx_top_zones_of_many_values_are_exact(spark):
    # zone i has i % 50 + 1 rows; zone 0's row has none
    zones = spark.range(2500).select(F.when(F.col("id") > 0, F.col("id")).cast("int").alias("PULocationID"), F.explode(F.sequence(F.lit(0), F.col("id") % 50)))
    found = raw.approx_top_pickup_zones(zones.repartition(4), k=3, counters=1900).collect()
    assert [tuple(r) for r in found] == [(49, 50), (99, 50), (149, 50)]


def test_approx_top_zones_bound(spark, sf01):
    top = raw.approx_top_pickup_zones_job(spark, sf01).collect()
    table = pq.read_table(os.path.join(sf01, "yellow_trip_raw.parquet"), columns=["PULocationID"]).to_pandas()
    counts = table["PULocationID"].value_counts(dropna=False)
    n = len(table)
    tenth = sorted(counts.values, reverse=True)[9]
    for r in top:
        true = counts.get(r.PULocationID, 0) if r.PULocationID is not None else int(table["PULocationID"].isna().sum())
        assert abs(r.estimated_count - true) <= 0.001 * n
    must = {k for k, v in counts.items() if v > tenth + 0.002 * n}
    assert must <= {r.PULocationID for r in top}


def test_approx_distinct_keys_within_bounds(spark, sf01):
    got = {r.pickup_date: (r.raw_rows, r.distinct_keys) for r in raw.approx_distinct_trip_keys_job(spark, sf01).collect()}
    exact = {
        r.d: (r.raw_rows, r.keys)
        for r in raw.read_raw(spark, os.path.join(sf01, "yellow_trip_raw.parquet"))
        .groupBy(F.to_date("tpep_pickup_datetime").alias("d"))
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_distinct(F.struct("VendorID", "tpep_pickup_datetime")).alias("keys"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for d, (rows, keys) in exact.items():
        assert got[d][0] == rows
        tol = 10 if keys < 200 else 0.05 * keys
        assert abs(got[d][1] - keys) <= tol


def test_approx_quantiles_have_bounded_rank_error(spark, sf01):
    stored = spark.read.parquet(os.path.join(sf01, "stored_trips.parquet"))
    fares = np.sort(stored.select("fare_amount").toPandas()["fare_amount"].dropna().to_numpy())
    r = {x.column_name: x for x in reports.approx_profile_stored_trips(stored).collect()}["fare_amount"]
    n = len(fares)
    for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
        lo, hi = np.searchsorted(fares, v, "left"), np.searchsorted(fares, v, "right")
        assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def exact_ranks(edges, nodes, d=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, x in edges:
        w[idx[u], idx[v]] += x
    out = w.sum(1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    r = np.linalg.solve(np.eye(n) - d * p.T, np.full(n, (1 - d) / n))
    return {v: r[i] / r.sum() for v, i in idx.items()}


def test_stationary_ranks_with_dangling_nodes_and_self_loops(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 2, 2.0), (3, 1, 1.0), (1, 4, 1.0)]
    nodes = [1, 2, 3, 4, 5]
    e = spark.createDataFrame(edges, "src int, dst int, weight double")
    v = spark.createDataFrame([(x,) for x in nodes], "node int")
    got = {r.node: r.rank for r in stationary_ranks(e, v).collect()}
    want = exact_ranks(edges, nodes)
    for k in nodes:
        assert abs(got[k] - want[k]) <= 1e-9 * want[k]


def test_heavy_hitters_sketch_path_matches_bound_on_raw_zones(spark, sf01):
    df = spark.read.parquet(os.path.join(sf01, "yellow_trip_raw.parquet")).select("PULocationID")
    n = df.count()
    est = {r.PULocationID: r.estimated_count for r in heavy_hitters(df, "PULocationID", counters=20).collect()}
    exact = {r.PULocationID: r["count"] for r in df.groupBy("PULocationID").count().collect()}
    for k, v in est.items():
        assert v <= exact[k] and exact[k] - v <= n / 21
    for k, v in exact.items():
        if v > n / 21:
            assert k in est
