"""Data for others: what each vendor is owed for a month, and trips that outsiders may see."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import hour_start, nan_to_null
from farebox.plans import RAW_TABLE, read_stored, read_zones, table_path
from farebox.plans.raw import read_raw
from farebox.schema import RAW_SCHEMA, STORED_COLUMNS
from farebox.session import run_folder
from farebox.sources.tables import publish_atomic, publish_existing, read_table

log = logging.getLogger("farebox.handover")

#: What a total consists of.
CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"]
#: Tables that the jobs write: records whose charges miss their total, and trips for outsiders.
UNEXPLAINED_TABLE, RELEASED_TABLE = "unexplained_records", "released_trips"

#: Trips that must look alike before they are released.
LEAST_ALIKE = 5
#: What each level of release shows, from the most exact to the least.
LEVELS = [
    ["pickup_hour", "pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough"],
    ["pickup_hour", "pickup_zone", "pickup_borough", "dropoff_borough"],
    ["pickup_hour", "pickup_borough", "dropoff_borough"],
    ["pickup_hour"],
]


def _cents(name: str) -> Column:
    """An amount in dollars and cents, half a cent away from zero; null if it isn't a finite number."""
    return F.when(F.abs(name) < float("inf"), F.col(name)).cast("decimal(28,2)")  # NaN is above infinity


def explained_records(raw: DataFrame) -> DataFrame:
    """Each different raw record once, with the part of its total that no charge explains."""
    known = [F.coalesce(_cents(c), F.lit(0).cast("decimal(28,2)")) for c in CHARGES]
    unexplained = _cents("total_amount") - sum(known[1:], known[0])
    return raw.select(*RAW_SCHEMA.fieldNames()).distinct().withColumn("unexplained", unexplained.cast("decimal(28,2)"))


def settlement(records: DataFrame) -> DataFrame:
    """Per vendor and charge: the sums collected and refunded, and records without the amount.

    ``records`` come from :func:`explained_records`.  One grouping sums all
    charges, and only its few rows are turned into one row a charge.
    """
    amounts = {c: _cents(c) for c in [*CHARGES, "total_amount"]} | {"unexplained": F.col("unexplained")}
    total = lambda x: F.coalesce(F.sum(x).cast("double"), F.lit(0.0))
    sums = [
        F.struct(
            F.lit(c).alias("charge"), total(F.when(x > 0, x)).alias("collected"), total(F.when(x < 0, x)).alias("refunded"), F.count_if(x.isNull()).alias("missing_records")
        ).alias(f"_{c}")
        for c, x in amounts.items()
    ]
    return records.groupBy("VendorID").agg(*sums).select("VendorID", F.inline(F.array(*(f"_{c}" for c in amounts))))


def release_levels(trips: DataFrame, zones: DataFrame, least: int = LEAST_ALIKE) -> DataFrame:
    """Different trips with the columns of a release and their level, null for those to withhold.

    A trip goes out at the first level at which at least ``least`` trips not
    yet released agree in all it shows.  Trips are counted by hour and zones
    first, so levels are found on few rows, all of an hour in one task.
    """
    whole = lambda c: F.round(nan_to_null(c)).try_cast("long")
    rows = trips.select(*STORED_COLUMNS).distinct().select(
        hour_start("pickup_datetime").alias("pickup_hour"), F.col("pu_location_id").alias("pickup_zone"), F.col("do_location_id").alias("dropoff_zone"),
        whole("trip_distance").alias("miles"), whole("fare_amount").alias("dollars"),
    )
    key = ["pickup_hour", "pickup_zone", "dropoff_zone"]
    places = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("trips"))
    for end in ("pickup", "dropoff"):
        places = places.join(zones.select(F.col("LocationID").alias(f"{end}_zone"), F.col("Borough").alias(f"{end}_borough")), f"{end}_zone", "left")
    places = places.repartition("pickup_hour").withColumn("level", F.lit(None).cast("int"))
    for number, shown in enumerate(LEVELS, 1):
        alike = F.sum(F.when(F.col("level").isNull(), F.col("trips"))).over(Window.partitionBy(*shown))
        places = places.withColumn("level", F.coalesce("level", F.when(alike >= least, number)))
    a, b = rows.alias("a"), places.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in key]
    shows = lambda c: F.when(F.col("level") <= sum(c in shown for shown in LEVELS), F.col(f"b.{c}")).alias(c)
    return a.join(b, same).select("level", "b.pickup_hour", *map(shows, ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"]), "miles", "dollars")


# --- entry points: (spark, data_dir) -> DataFrame ------------------------------------


def settle_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the raw month, and publish the records that don't add up as ``UNEXPLAINED_TABLE``."""
    path = run_folder(spark, "settlement", "records")
    records = explained_records(read_raw(spark, table_path(data_dir, RAW_TABLE)))
    records.withColumn("adds_up", F.coalesce(F.col("unexplained") == 0, F.lit(True))).write.partitionBy("adds_up").parquet(path)
    publish_existing(spark, posixpath.join(path, "adds_up=false"), UNEXPLAINED_TABLE, records.schema)
    return settlement(spark.read.schema(records.schema).parquet(path))


def release_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish what outsiders may see of the stored trips as ``RELEASED_TABLE``, and log how many are withheld."""
    seen = Observation()
    trips = release_levels(read_stored(spark, data_dir), read_zones(spark, data_dir))
    counted = trips.observe(seen, F.count_if(F.col("level").isNull()).alias("withheld"), F.count("level").alias("released"))
    publish_atomic(counted.where("level IS NOT NULL"), RELEASED_TABLE)
    log.info("released %d trips, withheld %d", seen.get["released"], seen.get["withheld"])
    return read_table(spark, RELEASED_TABLE)
