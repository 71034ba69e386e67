"""Stationary ranks of a weighted random walk (PageRank with dangling nodes).

The power iteration runs as Spark joins and aggregates.  One step is

    x(v) = d * sum_u r(u) * w(u, v) / W(u)
    r'(v) = x(v) + (1 - sum_v x(v)) / N

The second line spreads both the teleport mass ``(1 - d)`` and the mass of
nodes without outgoing edges evenly over all nodes: because ranks sum to 1,
the missing mass is exactly ``(1 - d) + d * dangling``.  So a step needs no
scalar from the driver, and several steps are planned as one job.  The
lineage is cut with ``checkpoint()`` every ``steps_per_check`` steps, where
the change of the last step is also measured.

The rank vector has one row per node.  It is broadcast into the edge join
when the node count is within ``MAX_BROADCAST_NODES`` (counted once), and the
normalising sum runs over it; nothing proportional to the edges or to the
input trips reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import shared_dir

MAX_BROADCAST_NODES = 5_000_000

# Edges per partition of the edge list; a small graph is iterated in one task.
EDGES_PER_PARTITION = 2_000_000


def _step(
    moves: DataFrame, nodes: DataFrame, ranks: DataFrame, n: int, damping: float, small: bool
) -> DataFrame:
    r = F.broadcast(ranks) if small else ranks
    contrib = (
        moves.join(r.select(F.col("node").alias("src"), "rank"), "src")
        .groupBy(F.col("dst").alias("node"))
        .agg((F.lit(damping) * F.sum(F.col("p") * F.col("rank"))).alias("_x"))
    )
    if small:
        contrib = F.broadcast(contrib)
    x = nodes.join(contrib, "node", "left").select("node", F.coalesce("_x", F.lit(0.0)).alias("_x"))
    missing = F.lit(1.0) - F.sum("_x").over(Window.partitionBy())
    return x.select("node", (F.col("_x") + missing / F.lit(float(n))).alias("rank"))


def stationary_ranks(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 1000,
    steps_per_check: int = 10,
) -> DataFrame:
    """Ranks ``r`` with ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + dangling / N)``.

    ``edges``: (src, dst, weight) with positive weights; ``nodes``: (node)
    listing every node.  Nodes without outgoing weight spread their rank
    evenly over all nodes.  Stops when one step changes the ranks by less
    than ``tol`` in L1 norm, and fails if ``max_iter`` steps don't get there;
    ranks sum to 1.
    """
    shared_dir(edges.sparkSession)  # checkpoint() below needs the shared folder
    nodes = nodes.select("node").distinct().cache()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    small = n <= MAX_BROADCAST_NODES
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    moves = (
        edges.groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
        .join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
        .checkpoint()
    )
    parts = max(1, -(-moves.count() // EDGES_PER_PARTITION))
    moves = moves.repartition(parts).checkpoint()
    nodes = nodes.repartition(parts)
    # Start from each node's share of all incoming weight, smoothed by the
    # teleport term: already close to the answer, so fewer steps are needed.
    in_weight = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("_in"))
    total = in_weight.agg(F.sum("_in")).first()[0] or 0.0
    start = nodes.join(in_weight, "node", "left").select(
        "node",
        (
            F.lit((1.0 - damping) / n)
            + (F.lit(damping) * F.coalesce("_in", F.lit(0.0)) / F.lit(total) if total > 0 else F.lit(damping / n))
        ).alias("rank"),
    )
    ranks = start.checkpoint()
    done = 0
    while done < max_iter:
        previous = ranks
        for _ in range(steps_per_check - 1):
            previous = _step(moves, nodes, previous, n, damping, small)
        current = _step(moves, nodes, previous, n, damping, small)
        # Both vectors come from one lineage; checkpoint them together.
        both = (
            current.join(previous.withColumnRenamed("rank", "_prev"), "node")
            .select("node", "rank", "_prev")
            .checkpoint()
        )
        done += steps_per_check
        change = both.agg(F.sum(F.abs(F.col("rank") - F.col("_prev")))).first()[0]
        ranks = both.select("node", "rank")
        if change is not None and change < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {change} after {done} steps")
