"""Checks of a delivered month: late rows, gaps, drift from the stored month, and trips lost to shared keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import hour_start, nan_to_null
from farebox.operators.cleaning import fare_ok, interval_ok, label_first_rows, to_stored_columns
from farebox.operators.running import running_shares
from farebox.plans import RAW_TABLE, read_stored, table_path
from farebox.plans.monthly import DELIVERED_MONTH
from farebox.plans.raw import clean_trips_job, read_loadable, read_raw
from farebox.schema import MISSING_SENTINEL, STORED_COLUMNS
from farebox.sources.files import FILE_PATH, ROW_INDEX, with_row_position

#: Rows of a file that one task walks through in order.
SLICE_ROWS = 1_000_000
#: How far behind its file's clock a row may be, in seconds.
LATE_SECONDS = 3600

AMOUNTS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]
CODES = ["vendor_id", "payment_type", "pu_location_id", "do_location_id"]
_SENTINELS = ("passenger_count", "payment_type")


def month_bounds(month: str) -> tuple[Column, Column]:
    """The first instants of a month such as ``2026-01`` and of the next one, as wall-clock times."""
    first = dt.datetime.strptime(month, "%Y-%m")
    following = (first + dt.timedelta(days=31)).replace(day=1)
    return tuple(F.lit(str(x)).cast("timestamp_ntz") for x in (first, following))


def _pickup(month: str) -> Column:
    """A raw row's pickup, or null if it isn't in the month."""
    start, end = month_bounds(month)
    pickup = F.col("tpep_pickup_datetime").cast("timestamp_ntz")
    return F.when((pickup >= start) & (pickup < end), pickup)


def late_arrivals(raw: DataFrame, month: str = DELIVERED_MONTH, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per vendor: raw rows, dated rows, rows more than an hour behind their file's clock, and the greatest lag.

    A file's clock is the latest pickup so far, among rows dated in the month.
    This running maximum is taken in two steps: over the slices' own maxima,
    and within each slice from what the slices before it reached.  Slices are
    ranges of row numbers, so it doesn't matter how files are split for reading.
    """
    rows = raw.select("VendorID", FILE_PATH, F.floor(F.col(ROW_INDEX) / slice_rows).alias("slice"), ROW_INDEX, _pickup(month).alias("pickup"))
    tops = rows.groupBy(FILE_PATH, "slice").agg(F.max("pickup").alias("top"))
    before = Window.partitionBy(FILE_PATH).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = tops.select(FILE_PATH, "slice", F.max("top").over(before).alias("reached"))  # one row a slice
    inside = Window.partitionBy(FILE_PATH, "slice").orderBy(ROW_INDEX).rowsBetween(Window.unboundedPreceding, 0)
    timed = rows.withColumn("latest", F.max("pickup").over(inside)).join(reached, [FILE_PATH, "slice"])
    timed = timed.withColumn("clock", F.greatest("latest", "reached"))
    lag = F.expr("timestampdiff(MICROSECOND, pickup, clock)")
    return timed.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("pickup").alias("dated_rows"),
        F.count_if(lag > LATE_SECONDS * 1_000_000).alias("late_rows"),
        F.floor(F.max(lag) / 1_000_000).cast("long").alias("max_lag_seconds"),
    )


def feed_gaps(raw: DataFrame, stored: DataFrame, month: str = DELIVERED_MONTH) -> DataFrame:
    """Runs of hours of the month in which a vendor known from either table sent no trip.

    Only hours with trips are listed, with one mark before and one after the
    month for each vendor; gaps lie between neighbours more than an hour apart.
    """
    start, end = month_bounds(month)
    hours = raw.select("VendorID", hour_start(_pickup(month)).alias("hour")).where("hour IS NOT NULL")
    vendors = raw.select("VendorID").union(stored.select("vendor_id")).distinct()
    marks = vendors.select("VendorID", F.explode(F.array(start - F.expr("INTERVAL 1 HOUR"), end)).alias("hour"))
    seen = hours.distinct().union(marks).where("VendorID IS NOT NULL")
    following = F.lead("hour").over(Window.partitionBy("VendorID").orderBy("hour"))  # at most the month's hours
    gaps = seen.select("VendorID", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"), following.alias("gap_end"))
    return gaps.where("gap_start < gap_end").withColumn("gap_hours", F.expr("timestampdiff(HOUR, gap_start, gap_end)"))


def load_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """How far each column's values have moved between two tables of stored trips.

    Amounts: the largest difference between the shares of values up to the
    same number.  Codes: half the sum of the differences between the codes'
    shares.  Both come from one count of each column's distinct values.
    Missing values (NULL, NaN and -1 where it stands for them) are counted apart.
    """

    def cells(trips: DataFrame, is_new: int) -> DataFrame:
        value = lambda c: nan_to_null(F.col(c).cast("double"))
        known = lambda c: F.when(value(c) != MISSING_SENTINEL, value(c)) if c in _SENTINELS else value(c)
        table = F.array(*(F.struct(F.lit(c).alias("column_name"), known(c).alias("value")) for c in AMOUNTS + CODES))
        return trips.select(F.inline(table), F.lit(is_new).alias("is_new"))

    counts = cells(old, 0).union(cells(new, 1)).groupBy("column_name", "value").agg(F.count_if(F.col("is_new") == 0).alias("old"), F.count_if(F.col("is_new") == 1).alias("new"))
    shares = running_shares(counts, "column_name", "value", ["old", "new"])
    total = lambda c: F.coalesce(F.max(f"{c}_total"), F.lit(0))
    missing = lambda c: F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(c))), F.lit(0))
    apart = F.abs(F.col("old") / F.col("old_total") - F.col("new") / F.col("new_total"))
    up_to = F.abs(F.col("old_upto") / F.col("old_total") - F.col("new_upto") / F.col("new_total"))
    found = shares.groupBy("column_name").agg(
        total("old").alias("old_values"), total("new").alias("new_values"), missing("old").alias("old_missing"), missing("new").alias("new_missing"),
        F.max(up_to).alias("_up_to"), (F.sum(apart) / 2).alias("_apart"),
    )
    names = old.sparkSession.createDataFrame([(c,) for c in AMOUNTS + CODES], "column_name string")
    drift = F.when((F.col("old_values") > 0) & (F.col("new_values") > 0), F.when(F.col("column_name").isin(CODES), F.col("_apart")).otherwise(F.col("_up_to")))
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("old_values", "new_values", "old_missing", "new_missing")]
    return names.join(found, "column_name", "left").select("column_name", *counted, drift.alias("drift"))


def recover_merged_trips(raw: DataFrame) -> DataFrame:
    """Distinct valid trips of positioned raw rows that the cleaning doesn't return.

    Rows are equal if all stored columns are, NULL equal to NULL.  One
    grouping finds both the distinct trips and whether one of a trip's rows is
    kept by the cleaning.
    """
    valid = label_first_rows(raw).where(fare_ok() & interval_ok())
    typed = to_stored_columns(valid, extra=["_is_first"])
    trips = typed.groupBy(*STORED_COLUMNS).agg(F.bool_or("_is_first").alias("_kept"))
    return trips.where(~F.col("_kept")).select(*STORED_COLUMNS)


# --- entry points: (spark, data_dir) -> DataFrame ------------------------------------


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(read_raw(spark, table_path(data_dir, RAW_TABLE)))


def feed_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_gaps(read_raw(spark, table_path(data_dir, RAW_TABLE)), read_stored(spark, data_dir))


def load_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_drift(read_stored(spark, data_dir), clean_trips_job(spark, data_dir))


def recover_merged_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recover_merged_trips(with_row_position(read_loadable(spark, table_path(data_dir, RAW_TABLE))))
