"""Exact quantiles without gathering a column in one task.

For each group the quantile ``q`` of ``n`` values is the linear
interpolation between the order statistics at zero-based ranks
``floor(q (n-1))`` and the next one.  The job:

1. counts each distinct (group, value) pair -- a map-side combined aggregate;
2. range-partitions those counts by (group, value) (Spark samples the
   boundaries), so every task holds one contiguous slice of the sorted
   values;
3. totals each slice per group (one small row per task and group) and turns
   the totals into running offsets;
4. adds each value's running count inside its slice to the slice's offset,
   giving the global rank range every distinct value covers;
5. joins the few target ranks per group (equality on the group, then a rank
   range test) and interpolates.

No task ever holds more than its slice of distinct values, however many
values a group has.

When a first, cheap pass (HyperLogLog distinct counts per group) shows every
group has at most ``SINGLE_TASK_DISTINCT_LIMIT`` distinct values, Spark's own
exact ``percentile`` is used instead: its value -> count map then has a
proven small size, and the job needs far fewer stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on slices of the distinct values; Spark uses fewer when there
# are fewer values.
MAX_SLICES = 1024

# Groups with at most this many distinct values (a few megabytes of counts)
# are finished in one task by Spark's exact percentile.
SINGLE_TASK_DISTINCT_LIMIT = 200_000


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    qs: Sequence[float],
    slices: int | None = None,
    single_task_limit: int = SINGLE_TASK_DISTINCT_LIMIT,
) -> DataFrame:
    """Per group, the exact linearly interpolated quantiles ``qs`` of ``value``.

    NULL values are ignored.  Returns (group, quantiles) with ``quantiles``
    an array aligned with ``qs``; groups without values are absent.
    """
    present = df.filter(F.col(value).isNotNull())
    if fits_one_task(df, group, value, single_task_limit):
        return present.groupBy(group).agg(F.percentile(F.col(value), [float(q) for q in qs]).alias("quantiles"))
    return _range_quantiles(df, group, value, qs, slices)


def fits_one_task(df: DataFrame, group: str, value: str, limit: int = SINGLE_TASK_DISTINCT_LIMIT) -> bool:
    """Whether every group has few enough distinct values for Spark's one-task ``percentile``.

    One HyperLogLog pass; the factor 1.2 covers the sketch's error with a
    wide margin at a relative standard deviation of 0.05.
    """
    present = df.filter(F.col(value).isNotNull())
    widest = present.groupBy(group).agg(F.approx_count_distinct(value, 0.05).alias("ndv")).agg(F.max("ndv")).first()[0]
    return widest is None or widest * 1.2 <= limit


def _range_quantiles(df: DataFrame, group: str, value: str, qs: Sequence[float], slices: int | None) -> DataFrame:
    spark = df.sparkSession
    if slices is None:
        slices = min(MAX_SLICES, max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    counts = (  # inside a struct, a NULL group equals itself in joins
        df.filter(F.col(value).isNotNull())
        .groupBy(F.struct(F.col(group).alias("key")).alias("g"), F.col(value).alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # Both branches below read this one range exchange; Spark reuses it.
    ranged = counts.repartitionByRange(slices, "g", "v").withColumn("slice", F.spark_partition_id())

    totals = ranged.groupBy("slice", "g").agg(F.sum("c").alias("t"))
    before = Window.partitionBy("g").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "slice", "g", F.coalesce(F.sum("t").over(before), F.lit(0)).alias("offset"),
        F.sum("t").over(Window.partitionBy("g")).alias("n"),
    )
    inside = Window.partitionBy("slice", "g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.withColumn("upto", F.sum("c").over(inside)).join(F.broadcast(offsets), ["slice", "g"])
    ranked = ranked.select(
        "g",
        "v",
        (F.col("offset") + F.col("upto") - F.col("c")).alias("first_rank"),
        (F.col("offset") + F.col("upto")).alias("end_rank"),
    )

    per_group = offsets.select("g", "n").distinct()
    targets = per_group.select(
        "g",
        F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("qi", "q"),
        "n",
    ).select(
        "g",
        "qi",
        (F.col("q") * (F.col("n") - 1)).alias("pos"),
    ).select(
        "g",
        "qi",
        F.floor("pos").cast("long").alias("lo"),
        (F.col("pos") - F.floor("pos")).alias("frac"),
    )
    ends = targets.select("g", "qi", "frac", F.col("lo").alias("rank"), F.lit(0).alias("side")).unionByName(
        targets.select("g", "qi", "frac", (F.col("lo") + 1).alias("rank"), F.lit(1).alias("side"))
    )
    hit = ranked.join(F.broadcast(ends), "g").where(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    )
    picked = hit.groupBy("g", "qi").agg(
        F.min_by("v", "side").alias("lo_v"),
        F.max_by("v", "side").alias("hi_v"),
        F.first("frac").alias("frac"),
    )
    value_at = F.when(F.col("frac") == 0, F.col("lo_v")).otherwise(
        F.col("lo_v") + F.col("frac") * (F.col("hi_v") - F.col("lo_v"))
    )
    return picked.groupBy(F.col("g.key").alias(group)).agg(
        F.array_sort(F.collect_list(F.struct("qi", value_at.alias("x")))).alias("_qs")
    ).select(group, F.transform("_qs", lambda s: s["x"]).alias("quantiles"))
