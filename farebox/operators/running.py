"""Running totals and sweeps over sorted values that no single task holds whole."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import hour_start
from farebox.session import run_folder


def running_shares(counts: DataFrame, group: str, value: str, names: Sequence[str]) -> DataFrame:
    """Add ``<name>_upto`` and ``<name>_total``: counts of a group's values up to each one, and of all.

    ``counts`` has one row for each group and value.  Rows without a value
    come back too; they are in no total, and their ``_upto`` is null.  The
    counts are written once, as ranges of sorted values, and each range
    continues from the sums of those before it.
    """
    spark = counts.sparkSession
    path = run_folder(spark, "running", "ranges")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts.repartitionByRange(ranges, group, value).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    known = ranged.where(F.col(value).isNotNull())
    sums = known.groupBy(group, "_range").agg(*(F.sum(n).alias(f"_{n}") for n in names))
    all_ = Window.partitionBy(group)
    before = all_.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}_before") for n in names]
    starts = sums.select(group, "_range", *carried, *(F.sum(f"_{n}").over(all_).alias(f"{n}_total") for n in names))  # one row a range
    upto = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    summed = known.join(starts, [group, "_range"]).select(
        *counts.columns, *((F.col(f"_{n}_before") + F.sum(n).over(upto)).alias(f"{n}_upto") for n in names), *(f"{n}_total" for n in names)
    )
    return summed.unionByName(ranged.where(F.col(value).isNull()).drop("_range"), allowMissingColumns=True)


def in_progress(trips: DataFrame, start: str, end: str) -> DataFrame:
    """For each clock hour: the most intervals under way at one moment, and their time in it.

    Intervals count from ``start`` to before ``end``; those without length or
    without an end are left out.  Starts add one and ends take one, summed for
    each instant.  Hours are swept on their own: each begins with the number of
    intervals carried in, a running sum of the hours' totals before it.
    """
    valid = trips.where(F.col(start) < F.col(end)).select(start, end)
    ends = valid.select(F.inline(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))))
    instants = ends.groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", hour_start("at"))
    # An instant without a change stands at each hour's start, for what was carried in.
    instants = instants.union(instants.select(F.col("hour").alias("at"), F.lit(0).cast("long"), "hour").distinct()).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    rest = F.expr("timestampdiff(MICROSECOND, at, hour + INTERVAL 1 HOUR)")
    swept = instants.withColumn("open", F.sum("change").over(Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)))
    hours = swept.groupBy("hour").agg(F.max("open").alias("most"), F.sum("change").alias("net"), F.sum(F.col("change") * rest).alias("micros"))
    order = Window.orderBy("hour")  # one row an hour
    carried = F.coalesce(F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    busy = hours.withColumn("carried", carried).withColumn("following", F.lead("hour").over(order))
    own = busy.select("hour", (F.col("carried") + F.col("most")).alias("peak"), (F.col("carried") + F.col("micros") / 3.6e9).alias("hours"))
    # Hours in which nothing starts or ends keep the number that the hour before them leaves.
    left = F.col("carried") + F.col("net")
    quiet = busy.where((left > 0) & (F.col("following") > F.col("hour") + F.expr("INTERVAL 1 HOUR")))
    between = F.expr("sequence(hour + INTERVAL 1 HOUR, following - INTERVAL 1 HOUR, INTERVAL 1 HOUR)")
    return own.union(quiet.select(F.explode(between), left, left.cast("double"))).where("peak > 0")
