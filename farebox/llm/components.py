"""Connected groups of pairs, found by Spark in a few rounds of grouping and joining."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import run_folder


def _stars(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on the smallest it knows.

    ``edges`` go from ``a`` to a smaller ``b``, as do those returned.  This
    keeps all groups connected and ends in stars around their smallest nodes.
    """
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
    return small.union(least.select("a", "least")).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component``, its group's smallest node, for all others of each group.

    ``pairs`` has two columns of longs in any order; a pair of equal nodes
    says nothing.  Smallest nodes themselves aren't listed.  Each round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    spark = pairs.sparkSession
    folder = run_folder(spark, "components", "edges")
    a, b = (F.col(c) for c in pairs.columns)
    edges = pairs.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before, turn = None, 0
    while True:
        path = posixpath.join(folder, str(turn))
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, edges, turn = now, _stars(edges), turn + 1
