"""Reports over the stored trips table.

Every report is a grouped aggregate: Spark computes partial aggregates in
each task (so a hot zone or hour is combined before the shuffle) and only
group-sized rows move.  Means are exact decimal means rounded half away from
zero (see :mod:`farebox.functions`), so results do not depend on the order in
which partitions are combined.  Top-ten reports end in
``TakeOrderedAndProject``, never a global sort.

Each ``*_SQL`` constant states the same report in DuckDB SQL over tables
registered under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import (
    day_of_week,
    decimal6,
    hour_of_day,
    is_weekday_morning,
    mean_parts,
    nan_to_null,
    payment_label,
    rounded_decimal_sum,
    with_rounded_means,
)
from farebox.operators.profiling import profile_numeric
from farebox.operators.quantiles import exact_quantiles
from farebox.operators.relational import average_by, count_by, top_k
from farebox.operators.running import in_progress
from farebox.plans import read_stored, read_zones
from farebox.plans.sql import (
    duck_payment_label,
    duck_value,
    duck_rounded_mean,
    duck_rounded_sum,
    duck_weekday_morning,
)

# Lookup tables larger than this are joined with a shuffle instead of broadcast.
MAX_BROADCAST_LOOKUP_ROWS = 1_000_000


# --- weekday-morning zone rankings -------------------------------------------------


def weekday_morning_trips(trips: DataFrame) -> DataFrame:
    """Stored rows picked up 6-10 a.m. (hours 6..9) Monday to Friday, unchanged."""
    return trips.filter(is_weekday_morning("pickup_datetime"))


def top_pickup_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """Ten busiest pickup zones on weekday mornings; ties by zone id, NULL last."""
    counts = count_by(weekday_morning_trips(trips), [F.col("pu_location_id").cast("int").alias("pu_location_id")])
    return top_k(counts, "trip_count", ["pu_location_id"], k)


def top_dropoff_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """Ten dropoff zones receiving the most weekday-morning pickups."""
    counts = count_by(weekday_morning_trips(trips), [F.col("do_location_id").cast("int").alias("do_location_id")])
    return top_k(counts, "trip_count", ["do_location_id"], k)


def lookup_join(small: DataFrame) -> DataFrame:
    """Broadcast a lookup table after checking its size, else leave it to a shuffle join."""
    n = small.count()
    return F.broadcast(small) if n <= MAX_BROADCAST_LOOKUP_ROWS else small


def top_pickup_zones_named(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The weekday-morning top ten with borough and zone name from the lookup.

    The lookup is joined to the ten result rows only, after the ranking.
    """
    top = top_pickup_zones(trips, k)
    names = zones.select(
        F.col("LocationID").cast("int").alias("pu_location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
    )
    return (
        top.join(names, "pu_location_id", "left")
        .select("pu_location_id", "borough", "zone_name", "trip_count")
        .orderBy(F.desc("trip_count"), F.asc_nulls_last("pu_location_id"))
    )


def top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """Ten most frequent ordered (pickup zone, dropoff zone) pairs, with mean distance."""
    pairs = average_by(
        trips,
        [F.col("pu_location_id").cast("int").alias("pu_location_id"), F.col("do_location_id").cast("int").alias("do_location_id")],
        {"average_trip_distance": "trip_distance"},
        count_name="trip_count",
    )
    return top_k(pairs, "trip_count", ["pu_location_id", "do_location_id"], k).select(
        "pu_location_id", "do_location_id", "trip_count", "average_trip_distance"
    )


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per clock hour: the most trips under way at once, and the hours driven with passengers."""
    busy = in_progress(trips, "pickup_datetime", "dropoff_datetime")
    return busy.select(F.col("hour").alias("hour_start"), F.col("peak").alias("peak_trips"), F.col("hours").alias("trip_hours"))


# --- hourly, daily and payment reports ----------------------------------------------


def hourly_fare_tip(trips: DataFrame) -> DataFrame:
    """Per pickup hour 0..23: mean fare and tip (2 places) and trip count, by hour."""
    out = average_by(
        trips,
        [hour_of_day("pickup_datetime").alias("pickup_hours")],
        {"average_fare": "fare_amount", "average_tips": "tip_amount"},
        count_name="trip_count",
    )
    return out.select("pickup_hours", "average_fare", "average_tips", "trip_count").orderBy(
        F.asc_nulls_last("pickup_hours")
    )


def hourly_fare_tip_by_weekday(trips: DataFrame) -> DataFrame:
    """The hourly report split by day of week (Sunday 0 .. Saturday 6)."""
    out = average_by(
        trips,
        [day_of_week("pickup_datetime").alias("day_of_week"), hour_of_day("pickup_datetime").alias("pickup_hours")],
        {"average_fare": "fare_amount", "average_tips": "tip_amount"},
        count_name="trip_count",
    )
    return out.select("day_of_week", "pickup_hours", "average_fare", "average_tips", "trip_count").orderBy(
        F.asc_nulls_last("day_of_week"), F.asc_nulls_last("pickup_hours")
    )


def hourly_fare_tip_by_month(trips: DataFrame) -> DataFrame:
    """The hourly report split by pickup month (first day of the month)."""
    out = average_by(
        trips,
        [
            F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month"),
            hour_of_day("pickup_datetime").alias("pickup_hours"),
        ],
        {"average_fare": "fare_amount", "average_tips": "tip_amount"},
        count_name="trip_count",
    )
    return out.select("pickup_month", "pickup_hours", "average_fare", "average_tips", "trip_count").orderBy(
        F.asc_nulls_last("pickup_month"), F.asc_nulls_last("pickup_hours")
    )


def pickup_zone_hourly_counts(trips: DataFrame) -> DataFrame:
    """Trips per (pickup zone, pickup hour); absent combinations have no row."""
    return count_by(
        trips,
        [F.col("pu_location_id").cast("int").alias("pu_location_id"), hour_of_day("pickup_datetime").alias("pickup_hours")],
    )


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, mean fare and tip, and the exact total charged."""
    out = trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        *mean_parts("fare_amount", "average_fare"),
        *mean_parts("tip_amount", "average_tips"),
        rounded_decimal_sum("total_amount").alias("total_amount_sum"),
    )
    out = with_rounded_means(out, ["average_fare", "average_tips"])
    return out.select("pickup_date", "trip_count", "average_fare", "average_tips", "total_amount_sum").orderBy(
        F.asc_nulls_last("pickup_date")
    )


def payment_type_breakdown(trips: DataFrame) -> DataFrame:
    """Per payment label: trips and mean distance, busiest first, ties by label."""
    out = average_by(
        trips,
        [payment_label("payment_type").alias("payment_type_name")],
        {"average_trip_distance": "trip_distance"},
        count_name="total_trips",
    )
    return out.select("payment_type_name", "total_trips", "average_trip_distance").orderBy(
        F.desc("total_trips"), F.asc("payment_type_name")
    )


def payment_breakdown_by_vendor(trips: DataFrame) -> DataFrame:
    """The payment breakdown split by vendor."""
    out = average_by(
        trips,
        [F.col("vendor_id").cast("int").alias("vendor_id"), payment_label("payment_type").alias("payment_type_name")],
        {"average_trip_distance": "trip_distance"},
        count_name="total_trips",
    )
    return out.select("vendor_id", "payment_type_name", "total_trips", "average_trip_distance").orderBy(
        F.asc_nulls_last("vendor_id"), F.desc("total_trips"), F.asc("payment_type_name")
    )


def payment_distance_profile(trips: DataFrame) -> DataFrame:
    """Distance distribution per payment label: mean, median, 90th percentile, max, zeros.

    Quantiles are exact with linear interpolation, computed without
    gathering a label's distances in one task.  No rounding.
    """
    d = nan_to_null("trip_distance")
    labelled = trips.select(payment_label("payment_type").alias("payment_type_name"), d.alias("_d"), "trip_distance")
    out = labelled.groupBy("payment_type_name").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("_d").alias("mean_distance"),
        F.max("_d").alias("max_distance"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance_trips"),
    )
    quantiles = exact_quantiles(labelled, "payment_type_name", "_d", [0.5, 0.9]).withColumnRenamed("quantiles", "_q")
    out = out.join(quantiles, "payment_type_name", "left")
    return out.select(
        "payment_type_name",
        "total_trips",
        F.col("mean_distance").cast("double").alias("mean_distance"),
        F.col("_q")[0].cast("double").alias("p50_distance"),
        F.col("_q")[1].cast("double").alias("p90_distance"),
        F.col("max_distance").cast("double").alias("max_distance"),
        "zero_distance_trips",
    ).orderBy(F.desc("total_trips"), F.asc("payment_type_name"))


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    """Trips per stored passenger count (sentinel -1 and 0 kept apart), with share of all trips.

    The share's denominator is a window sum over the (few) groups, not a
    second pass over the trips.
    """
    counts = count_by(trips, [F.col("passenger_count").cast("int").alias("passenger_count")])
    total = F.sum("trip_count").over(Window.partitionBy())
    return counts.select(
        "passenger_count", "trip_count", (F.col("trip_count") / total).cast("double").alias("share")
    ).orderBy(F.asc_nulls_last("passenger_count"))


def borough_flow_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare between pickup and dropoff boroughs.

    Trips are first aggregated per (pickup zone, dropoff zone) -- exact sums
    and counts combine -- so the lookup is joined to at most zones^2 rows,
    never to the trips themselves; then the zone pairs roll up to boroughs.
    """
    pairs = trips.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(decimal6("fare_amount")).alias("_s"),
        F.count(decimal6("fare_amount")).alias("_c"),
    )
    lookup = zones.select(F.col("LocationID").alias("_id"), F.col("Borough").alias("_borough"))
    lookup = lookup_join(lookup)
    pu = lookup.select(F.col("_id").alias("pu_location_id"), F.col("_borough").alias("pickup_borough"))
    do = lookup.select(F.col("_id").alias("do_location_id"), F.col("_borough").alias("dropoff_borough"))
    named = pairs.join(pu, "pu_location_id", "left").join(do, "do_location_id", "left")
    out = named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("_n").cast("long").alias("trip_count"),
        F.sum("_s").alias("_average_fare__sum"),
        F.sum("_c").cast("long").alias("_average_fare__n"),
    )
    out = with_rounded_means(out, ["average_fare"])
    return out.select("pickup_borough", "dropoff_borough", "trip_count", "average_fare").orderBy(
        F.asc_nulls_last("pickup_borough"), F.asc_nulls_last("dropoff_borough")
    )


def airport_trip_summary(trips: DataFrame, zones: DataFrame, service_zone: str = "Airfields") -> DataFrame:
    """Per airfield zone: trips starting and ending there, with their exact mean fares.

    Trips are aggregated per pickup zone and per dropoff zone first (map-side
    combined), so only zone-sized rows meet the lookup.
    """
    air = lookup_join(
        zones.filter(F.col("service_zone") == service_zone).select(
            F.col("LocationID").cast("int").alias("zone_id"), F.col("Zone").alias("zone_name")
        )
    )
    starts = average_by(
        trips, [F.col("pu_location_id").cast("int").alias("zone_id")], {"average_fare_from": "fare_amount"}, "pickups"
    )
    ends = average_by(
        trips, [F.col("do_location_id").cast("int").alias("zone_id")], {"average_fare_to": "fare_amount"}, "dropoffs"
    )
    out = air.join(starts, "zone_id", "left").join(ends, "zone_id", "left")
    return out.select(
        "zone_id",
        "zone_name",
        F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"),
        "average_fare_from",
        F.coalesce("dropoffs", F.lit(0)).cast("long").alias("dropoffs"),
        "average_fare_to",
    ).orderBy("zone_id")


# Trips at or beyond this distance are left out of speed figures as implausible.
SPEED_MAX_MILES = 100


def hourly_trip_speed(trips: DataFrame) -> DataFrame:
    """Per pickup hour: plausible trips, their total miles and hours, and miles per hour.

    Plausible: positive duration and a distance from 0 to under 100 miles.
    Totals are exact decimals; ``average_mph`` is total miles over total
    hours (so long trips weigh more than in a mean of per-trip speeds),
    rounded half away from zero to 2 places.
    """
    seconds = F.expr("timestampdiff(SECOND, pickup_datetime, dropoff_datetime)")
    miles = decimal6("trip_distance")
    ok = (seconds > 0) & (miles >= 0) & (miles < SPEED_MAX_MILES)
    out = (
        trips.filter(ok)
        .groupBy(hour_of_day("pickup_datetime").alias("pickup_hours"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum(miles).alias("_miles"),
            F.sum(seconds).cast("long").alias("_seconds"),
        )
    )
    return out.select(
        "pickup_hours",
        "trip_count",
        F.round("_miles", 2).cast("double").alias("total_miles"),
        F.round(F.col("_seconds").cast("decimal(38,6)") / 3600, 2).cast("double").alias("total_hours"),
        F.round(F.col("_miles") * 3600 / F.col("_seconds").cast("decimal(38,0)"), 2).cast("double").alias("average_mph"),
    ).orderBy(F.asc_nulls_last("pickup_hours"))


# --- profiles and checks ------------------------------------------------------------

STORED_MEASURES = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]


def _stored_measure_values() -> dict:
    pc = F.col("passenger_count")
    values = {"passenger_count": F.when(pc == -1, F.lit(None)).otherwise(pc)}
    for c in STORED_MEASURES[1:]:
        values[c] = F.col(c)
    return values


def profile_stored_trips(trips: DataFrame) -> DataFrame:
    """count, mean, std, min, exact quartiles, max of the stored measures (-1 passengers missing)."""
    return profile_numeric(trips, _stored_measure_values(), exact=True)


def approx_profile_stored_trips(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`profile_stored_trips` with approximate quartiles (rank error < 1/accuracy)."""
    return profile_numeric(trips, _stored_measure_values(), exact=False, accuracy=accuracy)


def approx_hourly_fare_median(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup hour: exact trip count, approximate median and 90th percentile fare."""
    fare = nan_to_null("fare_amount")
    out = trips.groupBy(hour_of_day("pickup_datetime").alias("pickup_hours")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx(fare, [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "pickup_hours",
        "trip_count",
        F.col("_q")[0].cast("double").alias("median_fare"),
        F.col("_q")[1].cast("double").alias("p90_fare"),
    ).orderBy(F.asc_nulls_last("pickup_hours"))


VALIDATION_RULES = ["repeated_key", "bad_fare", "bad_interval", "null_payment_type", "null_passenger_count"]


def validate_stored_trips(trips: DataFrame) -> DataFrame:
    """Violations per load rule, with the table's row count.

    Rules: repeated (vendor, pickup) keys beyond the first, bad fares, bad
    intervals, NULL payment types and NULL passenger counts.  Per-key partial
    counts are aggregated first, so one pass and one key-sized shuffle
    answer all five rules.
    """
    fare = F.col("fare_amount")
    bad_fare = ~F.coalesce((fare > 0) & ~F.isnan(fare), F.lit(False))
    bad_interval = ~F.coalesce(F.col("pickup_datetime") < F.col("dropoff_datetime"), F.lit(False))
    per_key = trips.groupBy("vendor_id", "pickup_datetime").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(bad_fare).alias("bad_fare"),
        F.count_if(bad_interval).alias("bad_interval"),
        F.count_if(F.col("payment_type").isNull()).alias("null_payment_type"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passenger_count"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("checked_rows"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_key"),
        *[F.coalesce(F.sum(r), F.lit(0)).cast("long").alias(r) for r in VALIDATION_RULES[1:]],
    )
    cells = F.array(
        *[
            F.struct(F.lit(r).alias("rule_name"), F.col(r).alias("violations"), F.col("checked_rows").alias("checked_rows"))
            for r in VALIDATION_RULES
        ]
    )
    return totals.select(F.inline(cells))


# --- entry points: (spark, data_dir) -> DataFrame ------------------------------------


def trips_in_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_in_progress(read_stored(spark, data_dir))


def top_pickup_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zones(read_stored(spark, data_dir))


def top_dropoff_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_dropoff_zones(read_stored(spark, data_dir))


def top_pickup_zones_named_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zones_named(read_stored(spark, data_dir), read_zones(spark, data_dir))


def top_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_routes(read_stored(spark, data_dir))


def weekday_morning_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_morning_trips(read_stored(spark, data_dir))


def hourly_fare_tip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_fare_tip(read_stored(spark, data_dir))


def hourly_fare_tip_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_fare_tip_by_weekday(read_stored(spark, data_dir))


def pickup_zone_hourly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_zone_hourly_counts(read_stored(spark, data_dir))


def daily_trip_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trip_summary(read_stored(spark, data_dir))


def payment_type_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_type_breakdown(read_stored(spark, data_dir))


def payment_breakdown_by_vendor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_breakdown_by_vendor(read_stored(spark, data_dir))


def payment_distance_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_distance_profile(read_stored(spark, data_dir))


def passenger_count_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return passenger_count_distribution(read_stored(spark, data_dir))


def borough_flow_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_flow_counts(read_stored(spark, data_dir), read_zones(spark, data_dir))


def profile_stored_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_stored_trips(read_stored(spark, data_dir))


def approx_profile_stored_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_profile_stored_trips(read_stored(spark, data_dir))


def approx_hourly_fare_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_hourly_fare_median(read_stored(spark, data_dir))


def airport_trip_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_trip_summary(read_stored(spark, data_dir), read_zones(spark, data_dir))


def hourly_trip_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_trip_speed(read_stored(spark, data_dir))


def validate_stored_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_stored_trips(read_stored(spark, data_dir))


# --- the same reports in DuckDB SQL -------------------------------------------------

TOP_PICKUP_ZONES_SQL = f"""
SELECT CAST(pu_location_id AS INTEGER) AS pu_location_id, count(*) AS trip_count
FROM stored_trips
WHERE {duck_weekday_morning('pickup_datetime')}
GROUP BY pu_location_id
ORDER BY trip_count DESC, pu_location_id ASC NULLS LAST
LIMIT 10
"""

TOP_DROPOFF_ZONES_SQL = f"""
SELECT CAST(do_location_id AS INTEGER) AS do_location_id, count(*) AS trip_count
FROM stored_trips
WHERE {duck_weekday_morning('pickup_datetime')}
GROUP BY do_location_id
ORDER BY trip_count DESC, do_location_id ASC NULLS LAST
LIMIT 10
"""

TOP_PICKUP_ZONES_NAMED_SQL = f"""
WITH top AS (
  SELECT CAST(pu_location_id AS INTEGER) AS pu_location_id, count(*) AS trip_count
  FROM stored_trips
  WHERE {duck_weekday_morning('pickup_datetime')}
  GROUP BY pu_location_id
  ORDER BY trip_count DESC, pu_location_id ASC NULLS LAST
  LIMIT 10
)
SELECT t.pu_location_id, z.Borough AS borough, z.Zone AS zone_name, t.trip_count
FROM top t LEFT JOIN taxi_zones z ON z.LocationID = t.pu_location_id
ORDER BY t.trip_count DESC, t.pu_location_id ASC NULLS LAST
"""

TOP_ROUTES_SQL = f"""
SELECT CAST(pu_location_id AS INTEGER) AS pu_location_id, CAST(do_location_id AS INTEGER) AS do_location_id,
       count(*) AS trip_count, {duck_rounded_mean('trip_distance')} AS average_trip_distance
FROM stored_trips
GROUP BY pu_location_id, do_location_id
ORDER BY trip_count DESC, pu_location_id ASC NULLS LAST, do_location_id ASC NULLS LAST
LIMIT 10
"""

WEEKDAY_MORNING_TRIPS_SQL = f"""
SELECT * FROM stored_trips WHERE {duck_weekday_morning('pickup_datetime')}
"""

HOURLY_FARE_TIP_SQL = f"""
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hours,
       {duck_rounded_mean('fare_amount')} AS average_fare,
       {duck_rounded_mean('tip_amount')} AS average_tips,
       count(*) AS trip_count
FROM stored_trips
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
"""

HOURLY_FARE_TIP_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hours,
       {duck_rounded_mean('fare_amount')} AS average_fare,
       {duck_rounded_mean('tip_amount')} AS average_tips,
       count(*) AS trip_count
FROM stored_trips
GROUP BY 1, 2
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

PICKUP_ZONE_HOURLY_COUNTS_SQL = """
SELECT CAST(pu_location_id AS INTEGER) AS pu_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hours,
       count(*) AS trip_count
FROM stored_trips
GROUP BY 1, 2
"""

DAILY_TRIP_SUMMARY_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count,
       {duck_rounded_mean('fare_amount')} AS average_fare,
       {duck_rounded_mean('tip_amount')} AS average_tips,
       {duck_rounded_sum('total_amount')} AS total_amount_sum
FROM stored_trips
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
"""

PAYMENT_TYPE_BREAKDOWN_SQL = f"""
SELECT {duck_payment_label('payment_type')} AS payment_type_name, count(*) AS total_trips,
       {duck_rounded_mean('trip_distance')} AS average_trip_distance
FROM stored_trips
GROUP BY 1
ORDER BY total_trips DESC, payment_type_name ASC
"""

PAYMENT_BREAKDOWN_BY_VENDOR_SQL = f"""
SELECT CAST(vendor_id AS INTEGER) AS vendor_id, {duck_payment_label('payment_type')} AS payment_type_name,
       count(*) AS total_trips, {duck_rounded_mean('trip_distance')} AS average_trip_distance
FROM stored_trips
GROUP BY 1, 2
ORDER BY 1 ASC NULLS LAST, total_trips DESC, payment_type_name ASC
"""

PAYMENT_DISTANCE_PROFILE_SQL = f"""
WITH t AS (
  SELECT {duck_payment_label('payment_type')} AS payment_type_name,
         CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS d, trip_distance
  FROM stored_trips
)
SELECT payment_type_name, count(*) AS total_trips, avg(d) AS mean_distance,
       quantile_cont(d, 0.5) AS p50_distance, quantile_cont(d, 0.9) AS p90_distance,
       max(d) AS max_distance, count(*) FILTER (WHERE trip_distance = 0) AS zero_distance_trips
FROM t
GROUP BY 1
ORDER BY total_trips DESC, payment_type_name ASC
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT CAST(passenger_count AS INTEGER) AS passenger_count, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER () AS share
FROM stored_trips
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
"""

BOROUGH_FLOW_COUNTS_SQL = f"""
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, count(*) AS trip_count,
       {duck_rounded_mean('t.fare_amount')} AS average_fare
FROM stored_trips t
LEFT JOIN taxi_zones pz ON pz.LocationID = t.pu_location_id
LEFT JOIN taxi_zones dz ON dz.LocationID = t.do_location_id
GROUP BY 1, 2
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

_PROFILE_SELECT = """
SELECT '{name}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN {missing} THEN NULL ELSE CAST({name} AS DOUBLE) END AS v FROM {table})
"""

PROFILE_STORED_TRIPS_SQL = "\nUNION ALL\n".join(
    _PROFILE_SELECT.format(
        name=c,
        table="stored_trips",
        missing=("passenger_count = -1" if c == "passenger_count" else f"isnan(CAST({c} AS DOUBLE))"),
    )
    for c in STORED_MEASURES
)

VALIDATE_STORED_TRIPS_SQL = """
WITH c AS (
  SELECT count(*) AS checked_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT vendor_id, pickup_datetime FROM stored_trips)) AS repeated_key,
         count(*) FILTER (WHERE NOT coalesce(fare_amount > 0 AND NOT isnan(fare_amount), false)) AS bad_fare,
         count(*) FILTER (WHERE NOT coalesce(pickup_datetime < dropoff_datetime, false)) AS bad_interval,
         count(*) FILTER (WHERE payment_type IS NULL) AS null_payment_type,
         count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count
  FROM stored_trips
)
SELECT 'repeated_key' AS rule_name, repeated_key AS violations, checked_rows FROM c
UNION ALL SELECT 'bad_fare', bad_fare, checked_rows FROM c
UNION ALL SELECT 'bad_interval', bad_interval, checked_rows FROM c
UNION ALL SELECT 'null_payment_type', null_payment_type, checked_rows FROM c
UNION ALL SELECT 'null_passenger_count', null_passenger_count, checked_rows FROM c
"""

AIRPORT_TRIP_SUMMARY_SQL = f"""
WITH a AS (SELECT CAST(LocationID AS INTEGER) AS zone_id, Zone AS zone_name FROM taxi_zones WHERE service_zone = 'Airfields'),
s AS (SELECT pu_location_id AS zone_id, count(*) AS pickups, {duck_rounded_mean('fare_amount')} AS average_fare_from
      FROM stored_trips GROUP BY 1),
e AS (SELECT do_location_id AS zone_id, count(*) AS dropoffs, {duck_rounded_mean('fare_amount')} AS average_fare_to
      FROM stored_trips GROUP BY 1)
SELECT a.zone_id, a.zone_name, coalesce(s.pickups, 0) AS pickups, s.average_fare_from,
       coalesce(e.dropoffs, 0) AS dropoffs, e.average_fare_to
FROM a LEFT JOIN s ON s.zone_id = a.zone_id LEFT JOIN e ON e.zone_id = a.zone_id
ORDER BY a.zone_id
"""

HOURLY_TRIP_SPEED_SQL = f"""
WITH t AS (
  SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hours,
         {duck_value('trip_distance')} AS miles,
         CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS BIGINT) AS seconds
  FROM stored_trips
)
SELECT pickup_hours, count(*) AS trip_count,
       CAST(round(sum(miles), 2) AS DOUBLE) AS total_miles,
       CAST(round(CAST(sum(seconds) AS DECIMAL(38,6)) / 3600, 2) AS DOUBLE) AS total_hours,
       CAST(round(sum(miles) * 3600 / CAST(sum(seconds) AS DECIMAL(38,0)), 2) AS DOUBLE) AS average_mph
FROM t
WHERE seconds > 0 AND miles >= 0 AND miles < 100
GROUP BY 1
ORDER BY 1
"""
