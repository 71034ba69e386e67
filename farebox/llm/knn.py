"""Exact top-k search by inner product, as a join of Voronoi groups.

Queries are grouped by their nearest pivot.  A group's radius and the best
scores that data surely reach against its pivot give a score that every
query of the group is sure to find k times.  A data vector goes only to
groups where its highest possible score reaches that bound; each group is
then solved in tasks of limited size, and their best rows are merged.  Where
vectors don't cluster, nothing can be left out and all data meet all groups.

Equal vectors are solved once, with as many of their ids as can matter.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import run_folder

#: Queries that a group has on average, and the number of groups at most.
GROUP_QUERIES, MOST_GROUPS = 1024, 1024
#: Data vectors, and queries, that one task compares.
BLOCK_DATA, BLOCK_QUERIES = 32_768, 2048


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _nearest(pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each query's group and its distance from the pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column("vector"))
                squares = (v**2).sum(1)[:, None] - 2 * v @ pivots.T + (pivots**2).sum(1)
                group = squares.argmin(1)
                away = np.sqrt(((v - pivots[group]) ** 2).sum(1))
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("vector"), pa.array(group), pa.array(away)], ["node", "vector", "group", "away"])

    return run


def _sure_scores(pivots: np.ndarray, radius: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per group the k highest scores that vectors reach with every query of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((0, len(pivots)))
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column("vector"))
                sure = v @ pivots.T - np.linalg.norm(v, axis=1)[:, None] * radius
                best = -np.sort(-np.concatenate([best, sure]), axis=0)[:k]
        groups = np.broadcast_to(np.arange(len(pivots)), best.shape)
        yield pa.RecordBatch.from_arrays([pa.array(groups.ravel()), pa.array(best.ravel())], ["group", "score"])

    return run


def _needed(pivots: np.ndarray, radius: np.ndarray, bound: np.ndarray, count: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The data of each group, or only their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            v = _matrix(batch.column("vector"))
            highest = v @ pivots.T + np.linalg.norm(v, axis=1)[:, None] * radius
            reach = highest >= bound - 1e-6 * (1 + np.abs(bound))  # rounding must lose none
            if count:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pivots))), pa.array(reach.sum(0))], ["group", "n"])
                continue
            for group in np.flatnonzero(reach.any(0)):
                rows = batch.filter(pa.array(reach[:, group]))
                yield pa.RecordBatch.from_arrays([rows.column("node"), rows.column("vector"), pa.array(np.full(rows.num_rows, group))], ["node", "vector", "group"])

    return run


def _solve(k: int) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        asks = block.column("asks").to_numpy()
        nodes, vectors = block.column("node").to_numpy(), _matrix(block.column("vector").combine_chunks())
        order = np.flatnonzero(~asks)
        order = order[np.argsort(nodes[order])]  # so that ties go to smaller ids
        data, queries = nodes[order], np.flatnonzero(asks)
        found: list[tuple[np.ndarray, ...]] = []
        for at in range(0, len(queries), 256):
            for query, scores in zip(nodes[queries[at : at + 256]], vectors[queries[at : at + 256]] @ vectors[order].T):
                few = np.arange(len(scores))
                if len(scores) > k:
                    few = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                few = few[np.argsort(-scores[few], kind="stable")][:k]
                found.append((np.full(len(few), query), data[few], scores[few].astype(np.int64)))
        columns = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query", "node", "score"), columns)))

    return run


def _bounded(df: DataFrame, groups: int, **columns: str) -> list[np.ndarray]:
    """Per-group facts as arrays; ``df`` has one row a group."""
    out = {c: np.zeros(groups) for c in columns}
    for row in df.collect():
        for c in columns:
            out[c][row["group"]] = row[columns[c]]
    return list(out.values())


def top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` best rows for each row of ``vectors`` that is a query, itself left out.

    ``vectors`` has vec_id and vector (whole numbers); ``is_query`` is a
    condition on them.  Returns query_id, rank (from 1), vec_id and score (the
    inner product), ties to the smaller vec_id; with fewer than k other rows,
    all of them.  Vectors that are null or hold a null take no part, nor do
    rows without vec_id.  Shorter vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "knn", "vectors")
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    length = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    full = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector")))
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).withColumn("vector", full).withColumn("asks", F.expr(is_query))
    # Equal vectors share a node, the smallest of their ids; k + 1 ids are enough for any query.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    classes = rows.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("vector").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    classes.write.parquet(posixpath.join(folder, "classes"))
    classes = spark.read.parquet(posixpath.join(folder, "classes"))
    queries = rows.where("asks").select("vec_id", "vector").join(classes.select("vector", "node"), "vector")
    queries.select("vec_id", "node").write.parquet(posixpath.join(folder, "queries"))
    queries = spark.read.parquet(posixpath.join(folder, "queries"))
    asked = classes.join(queries.select("node").distinct(), "node", "left_semi").select("node", "vector")

    groups = max(1, min(MOST_GROUPS, asked.count() // GROUP_QUERIES))
    pivots = np.array([r["vector"] for r in asked.orderBy(F.xxhash64("node"), "node").limit(groups).collect()], np.float64).reshape(-1, length)
    if not len(pivots):
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    groups = len(pivots)
    grouped = asked.mapInArrow(_nearest(pivots), "node long, vector array<long>, group long, away double")
    radius, asking = _bounded(grouped.groupBy("group").agg(F.max("away").alias("away"), F.count(F.lit(1)).alias("n")), groups, radius="away", asking="n")
    data = classes.select("node", "vector")
    best = Window.partitionBy("group").orderBy(F.desc("score"))
    sure = data.mapInArrow(_sure_scores(pivots, radius, k + 1), "group long, score double").withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    sure = sure.groupBy("group").agg(F.when(F.count(F.lit(1)) > k, F.min("score")).otherwise(F.lit(float("-inf"))).alias("bound"))
    (bound,) = _bounded(sure, groups, bound="bound")
    sizes = data.mapInArrow(_needed(pivots, radius, bound, True), "group long, n long").groupBy("group").agg(F.sum("n").alias("n"))
    (needed,) = _bounded(sizes, groups, needed="n")

    # Every block of a group's data meets every block of its queries.
    plan = [(g, max(1, -(-int(needed[g]) // BLOCK_DATA)), max(1, -(-int(asking[g]) // BLOCK_QUERIES))) for g in range(groups)]
    plan = F.broadcast(spark.createDataFrame(plan, "group long, data_blocks int, query_blocks int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    given = data.mapInArrow(_needed(pivots, radius, bound, False), "node long, vector array<long>, group long").join(plan, "group")
    given = given.select("group", own("data_blocks").alias("one"), every("query_blocks").alias("two"), "node", "vector", F.lit(False).alias("asks"))
    asking_rows = grouped.join(plan, "group").select("group", every("data_blocks").alias("one"), own("query_blocks").alias("two"), "node", "vector", F.lit(True).alias("asks"))
    found = given.union(asking_rows).groupBy("group", "one", "two").applyInArrow(_solve(k + 1), "query long, node long, score long")

    rank = lambda by: F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "vec_id"))
    spread = found.join(classes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    lists = spread.withColumn("nth", rank("query")).where(F.col("nth") <= k + 1).select("query", "score", "vec_id")
    answers = queries.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(lists, "query").where(F.col("vec_id") != F.col("query_id"))
    return answers.withColumn("rank", rank("query_id")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors for each fiftieth vector of the table, components in steps of 1/256."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    whole = lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * 256))
    return top_k(table.select("vec_id", F.transform("embedding", whole).alias("vector")), "vec_id % 50 = 0")
