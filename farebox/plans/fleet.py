"""Plans for the fleet from stored trips: where empty taxis should wait, and which trips could share one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import hour_start
from farebox.plans import read_stored
from farebox.schema import STORED_COLUMNS

#: How far apart the pickups of two trips in one taxi may be, in seconds.
SHARED_SECONDS = 300

ROUTE = ["pu_location_id", "do_location_id"]


def standby_taxis(trips: DataFrame) -> DataFrame:
    """Per zone and date: the fewest taxis that must wait there at midnight for every pickup to find one.

    That is the most by which a day's pickups ever exceed the dropoffs so far.
    A taxi may leave in the instant in which it arrives, so instants count as
    a whole.  Hours are swept on their own first and then follow each other,
    so that no task holds a busy zone's day.  Repeated rows are one trip;
    trips without length and ends without a zone don't count.
    """
    valid = trips.select(*STORED_COLUMNS).distinct().where("pickup_datetime < dropoff_datetime")
    end = lambda zone, at, pickups: F.struct(F.col(zone).alias("zone_id"), F.col(at).alias("at"), F.lit(pickups).alias("pickup"), F.lit(1 - pickups).alias("dropoff"))
    ends = valid.select(F.inline(F.array(end("pu_location_id", "pickup_datetime", 1), end("do_location_id", "dropoff_datetime", 0))))
    counts = [F.sum("pickup").alias("pickup"), F.sum("dropoff").alias("dropoff")]
    instants = ends.where("zone_id IS NOT NULL").groupBy("zone_id", "at").agg(*counts).withColumn("hour", hour_start("at"))

    needed = F.sum(F.col("pickup") - F.col("dropoff"))
    in_hour = Window.partitionBy("zone_id", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # The smallest pair is the greatest need, at its first instant.
    first_peak = F.min(F.struct((-F.col("needed")).alias("spare"), "at")).alias("peak")
    hours = instants.withColumn("needed", needed.over(in_hour)).groupBy("zone_id", "hour").agg(*counts, first_peak)

    earlier = Window.partitionBy("zone_id", "service_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # 24 rows at most
    carried = hours.withColumn("service_date", F.to_date("hour")).withColumn("carried", F.coalesce(needed.over(earlier), F.lit(0)))
    days = carried.select("*", (F.col("carried") - F.col("peak.spare")).alias("needed"), "peak.at").groupBy("zone_id", "service_date").agg(*counts, first_peak)
    standby = F.greatest(-F.col("peak.spare"), F.lit(0))
    return days.select(
        "zone_id", "service_date", F.col("pickup").alias("pickups"), F.col("dropoff").alias("dropoffs"),
        standby.alias("standby_taxis"), F.when(standby > 0, F.col("peak.at")).alias("all_out_at"),
    )


def _joined(runs: DataFrame, group: list[str], seconds: int) -> DataFrame:
    """Join a group's runs of pickups (first, last, trips) where one begins soon enough after the one before."""
    order = Window.partitionBy(*group).orderBy("first")
    wait = F.timestamp_diff("MICROSECOND", F.lag("last").over(order), F.col("first"))
    begins = runs.withColumn("begins", F.coalesce(wait > seconds * 1_000_000, F.lit(True)))
    numbered = begins.withColumn("run", F.count_if("begins").over(order))
    return numbered.groupBy(*group, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")).drop("run")


def shared_rides(trips: DataFrame, seconds: int = SHARED_SECONDS) -> DataFrame:
    """Per route: trips of one or two riders, and how many could be saved by pairing them.

    Where each pickup follows the one before within ``seconds``, neighbours
    can pair up, so a run of n such trips saves n / 2, rounded down.  Trips of
    different runs are too far apart.  Runs are found within each date and
    then joined over midnight; a date has few of them, however many trips
    there are.  Repeated rows are one trip; one without a pickup time pairs with none.
    """
    small = trips.select(*STORED_COLUMNS).distinct().where("passenger_count IN (1, 2) AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
    instants = small.groupBy(*ROUTE, F.col("pickup_datetime").alias("first")).agg(F.count(F.lit(1)).alias("trips"))
    dated = instants.withColumn("last", F.col("first")).withColumn("date", F.to_date("first"))
    runs = _joined(_joined(dated, [*ROUTE, "date"], seconds), ROUTE, seconds)
    saved = F.sum(F.when(F.col("first").isNotNull(), F.floor(F.col("trips") / 2)).otherwise(0))
    return runs.groupBy(*ROUTE).agg(F.sum("trips").alias("trip_count"), saved.alias("saved_trips"))


# --- entry points: (spark, data_dir) -> DataFrame ------------------------------------


def standby_taxis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standby_taxis(read_stored(spark, data_dir))


def shared_rides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_rides(read_stored(spark, data_dir))
